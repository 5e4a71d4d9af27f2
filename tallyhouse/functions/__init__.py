"""Column expressions for JSON parsing, local time conversion and text tokenization."""
