"""Data profiling: null counts, distinct counts, min/max values, distributions and correlations."""
