"""Ingestion of the two mainframe files: party records and address lines."""
