"""sources of vertexloom."""
