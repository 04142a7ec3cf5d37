"""Table-independent column expressions for both batch and streaming DataFrames."""
