"""Column expressions for parsing, validating and formatting cells, listings and documents."""
