"""Spark jobs that load, clean, validate and report on purchase records and their sources."""
