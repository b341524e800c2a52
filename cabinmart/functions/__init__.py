"""Column expressions: each business rule and unit conversion is defined here once."""
