"""Structured Streaming forms of the hourly roll-up, the enriched view and the keyed upsert."""
