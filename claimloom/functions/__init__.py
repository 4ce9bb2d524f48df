"""Column expressions for text normalization, locale parsing, JSON access and name similarity."""
