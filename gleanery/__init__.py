"""Spark jobs that turn CSV exports, listing pages and invoice texts into validated tables."""
