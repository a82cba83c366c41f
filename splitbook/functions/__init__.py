"""Column-level helpers shared by the operators: parsing, rounding and text."""
