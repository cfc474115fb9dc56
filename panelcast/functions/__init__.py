"""Column expressions: date parsing, calendar labels and fixed lookup tables."""
