"""Storage layer: scratch space for intermediate results, and persistent tables."""
