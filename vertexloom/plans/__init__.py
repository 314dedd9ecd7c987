"""plans of vertexloom."""
