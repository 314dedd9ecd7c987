"""functions of vertexloom."""
