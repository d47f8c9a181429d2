"""Data cleansing jobs: value normalisation, deduplication, latest-version selection and free-form field parsing."""
