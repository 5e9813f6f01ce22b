"""Column expressions and run stamps shared by the operators."""
