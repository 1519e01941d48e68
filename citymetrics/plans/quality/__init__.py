"""Data quality checks on landing files, feeds and staging, to catch bad data before it is used."""
