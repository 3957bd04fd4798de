"""Column expressions and ordered-scan building blocks shared by the operators."""
