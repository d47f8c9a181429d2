"""Ingest files and scraped rows with unpredictable schemas into tables, quarantining invalid data."""
