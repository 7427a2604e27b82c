"""Column expressions: file years, tag tokens, reputation cleaning, UTC calendar fields."""
