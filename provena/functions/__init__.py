"""Column expressions: time bases, exact money and rounding, units and bands."""
