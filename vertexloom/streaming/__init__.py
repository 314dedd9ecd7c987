"""streaming of vertexloom."""
