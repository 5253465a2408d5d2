"""Batch jobs that write results or keep stored tables up to date."""
