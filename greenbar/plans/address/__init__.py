"""Reconciliation of party feed addresses against the address master.

The job has two variants with different results: the *legacy* mainframe rules and the *converted*
SQL rules. ``parity`` reports the differences between them.
"""
