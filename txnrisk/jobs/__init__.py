"""Batch entry points. Each takes a SparkSession and paths, writes its output and returns a DataFrame."""
