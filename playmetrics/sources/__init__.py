"""Readers: the raw tables, the tolerant catalogue CSV parser and CSV text files."""

from playmetrics.sources.catalog import (
    bad_catalog_lines,
    catalog_file,
    catalog_widths,
    escaped_lines,
    field_count,
    parse_catalog,
    parse_file,
    split_fields,
)
from playmetrics.sources.raw import RawTables, load_raw

__all__ = [
    "RawTables",
    "bad_catalog_lines",
    "catalog_file",
    "catalog_widths",
    "escaped_lines",
    "field_count",
    "load_raw",
    "parse_catalog",
    "parse_file",
    "split_fields",
]
