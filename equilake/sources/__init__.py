"""Readers for landed data, and the Parquet tables that the jobs maintain."""
