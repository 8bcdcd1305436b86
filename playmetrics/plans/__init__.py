"""The star schema's tables, the enriched view, the batch build and the reports."""
