"""Sinks: versioned table publishing with atomic replacement, CSV export and views."""

from playmetrics.sinks.tables import TableStore, conform, write_csv

__all__ = ["TableStore", "conform", "write_csv"]
