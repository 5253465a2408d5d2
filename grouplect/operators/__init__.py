"""Reusable DataFrame transformations that all jobs are built from."""
