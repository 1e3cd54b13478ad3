"""Analyses of reported facts, filings and prices."""
