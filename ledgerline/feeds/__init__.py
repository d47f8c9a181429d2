"""Flatten stored API responses into tables of properties, addresses, forum threads and news articles."""
