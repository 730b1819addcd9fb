"""Column expressions and join helpers used by the operators."""
