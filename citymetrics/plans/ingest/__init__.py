"""Data ingestion and export: polling, hourly ingestion, landing loads and export jobs."""
