"""Readers and writers for Parquet, fixed-width text, binary records, reports and stored tables."""
