"""Column expressions for cleaning order fields, using only built-in Spark functions (no UDFs)."""
