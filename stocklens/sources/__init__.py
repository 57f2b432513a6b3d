"""Readers and writers: Parquet tables, delivered CSV lines, reports and catalog tables."""
