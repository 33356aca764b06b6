"""Incremental upkeep of the current person-month table and its derived tables, in batches or as a stream."""
