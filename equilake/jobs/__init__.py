"""Batch jobs that load, update, clean and query the warehouse."""
