"""Column expressions: calendar parts, access-log fields, formatting."""
