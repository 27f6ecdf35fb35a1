"""Column expressions for text, times, URLs, JSON and HTML."""
