"""Individual job steps, each run on full tables, for debugging unexpected results."""
