"""Column expressions: vector distances, hash-based random draws and number formatting."""
