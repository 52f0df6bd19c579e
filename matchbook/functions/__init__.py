"""Column expressions, date helpers, code lookups and the top-1 window."""
