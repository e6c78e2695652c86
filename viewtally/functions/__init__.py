"""Column expressions for time arithmetic and log wire formats."""
