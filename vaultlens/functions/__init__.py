"""Column expressions: record validation, event-time windows."""
