"""operators of vertexloom."""
