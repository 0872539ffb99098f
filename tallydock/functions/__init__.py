"""Column expressions for casts, CSV text, JSON text and type-tagged items."""
