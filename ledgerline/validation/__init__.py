"""Source-to-target reconciliation and data quality checks."""
