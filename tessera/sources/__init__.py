"""Readers that turn raw tables into typed DataFrames plus a quarantine."""

from tessera.sources.tables import Parsed, read_table, scan_text, scan_values

__all__ = ["Parsed", "read_table", "scan_text", "scan_values"]
