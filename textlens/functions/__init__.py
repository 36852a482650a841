"""Column functions for text, annotations and statistics."""
