"""I/O for files, the catalog, databases, published tables and scratch space."""
