"""Source readers, table schemas and lakehouse storage."""
