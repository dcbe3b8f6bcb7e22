"""Batch jobs, organized into one package per domain.

In each package, transformation functions take and return DataFrames, while ``run_*`` functions
take paths and publish outputs. ``queries`` runs each job against a data directory, and ``sql``
holds the equivalent DuckDB queries that the tests use as a reference.
"""

from datetime import date

# Run date used by the queries when none is specified.
DEFAULT_RUN_DATE = date(2024, 4, 1)
