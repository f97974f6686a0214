"""Column expressions and algorithms shared by the operators."""
