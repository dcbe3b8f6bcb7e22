"""The branch directory report."""
