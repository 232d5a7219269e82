"""Brute-force, single-process reference implementations used to verify the Spark query results."""
