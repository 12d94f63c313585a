"""Column expressions: billing calendar, payment histories, curves and delimited text."""
