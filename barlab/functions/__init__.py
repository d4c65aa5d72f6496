"""Column expressions: parsing, comparisons, windows and periods."""
