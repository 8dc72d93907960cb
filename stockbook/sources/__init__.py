"""Schemas, table readers and writers, and the table-maintenance jobs."""
