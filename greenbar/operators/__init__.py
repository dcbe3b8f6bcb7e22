"""Reusable, job-independent DataFrame transformations."""
