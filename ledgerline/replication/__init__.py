"""Replicate tables from a source system to the warehouse and validate the results."""
