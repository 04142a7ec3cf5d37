"""Reading and writing tables as typed DataFrames, rows of string fields or binary records."""
