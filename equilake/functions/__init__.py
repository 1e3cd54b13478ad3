"""Column expressions for dates, numbers, identifiers and raw documents."""
