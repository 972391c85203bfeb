"""Column-level functions for cell parsing, naming, JSON strings and decimal arithmetic."""
