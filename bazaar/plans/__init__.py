"""Retail jobs: each takes a Spark session and a folder of order tables and returns a DataFrame."""
