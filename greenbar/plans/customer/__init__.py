"""Cross-job customer views: links, duplicates, golden records and open work items."""
