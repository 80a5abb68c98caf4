"""Column expressions: vector arithmetic and flight-line field extraction."""
