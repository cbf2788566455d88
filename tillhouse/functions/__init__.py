"""Column expressions for money, dates, text and codes."""
