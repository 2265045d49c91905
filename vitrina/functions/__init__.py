"""Column expressions for the shop's rules."""
