"""Clean sales exports into one validated, deduplicated table in a single currency."""
