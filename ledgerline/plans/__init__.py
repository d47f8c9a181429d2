"""Load plans as tables: key ranges for a load and replication jobs for a source database."""
