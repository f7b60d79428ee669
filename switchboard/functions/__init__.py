"""Column expressions for JSON values, text, timestamps, file keys and templates."""
