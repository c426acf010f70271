"""Column-level functions: parsing dirty text, JSON, paths and text normalisation."""
