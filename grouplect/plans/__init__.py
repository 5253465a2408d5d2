"""Predefined queries. Each takes a SparkSession and a capture directory and returns a DataFrame.

Queries that write data also take a ``location``. If it is omitted, they use a scratch directory
that lasts until the application ends.
"""
