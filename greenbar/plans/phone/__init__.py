"""Customer phone records: annual confirmation prompts and phone number analysis."""
