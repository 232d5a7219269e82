"""Polite crawl scheduling and extraction of product records from fetched listing pages."""
