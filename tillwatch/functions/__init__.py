"""Column expressions and small array helpers shared by the operators."""
