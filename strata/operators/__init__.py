"""Reusable DataFrame operators: documents, graphs, sparse matrices, ranking and iteration."""
