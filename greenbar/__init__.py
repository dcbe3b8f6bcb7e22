"""Record reconciliation and fixed-width reporting for customer-data batches, on Spark."""

__version__ = "0.1.0"
