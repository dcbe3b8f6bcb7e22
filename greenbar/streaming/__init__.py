"""Structured Streaming versions of the jobs, reading incoming Parquet files.

Late records are never dropped, so there are no watermarks. Every result is a min, max or count
aggregate, and is therefore independent of arrival order and micro-batch boundaries.
"""
