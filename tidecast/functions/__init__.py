"""Column expressions: parsing, day boundaries, names, number formats."""
