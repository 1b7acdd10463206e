"""Structured Streaming jobs that keep clean tables, features and the log current."""
