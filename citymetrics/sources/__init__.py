"""Readers and writers for HTTP APIs, JSON responses, CSV files, tables and SQL databases."""
