"""Column expressions for cleaning and parsing catalog values."""
