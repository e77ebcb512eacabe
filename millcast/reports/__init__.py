"""Named measures over the gold tables and queries for the report pages."""
