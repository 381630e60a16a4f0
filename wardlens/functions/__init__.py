"""Column expressions for values, timestamps, clinical scalars, diagnosis codes, p-values and text formatting."""
