"""Extract records from fetched web pages, and profile crawls to help with writing extractors."""
