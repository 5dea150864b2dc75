"""Column expressions: parsing, text cleanup and geodesy."""
