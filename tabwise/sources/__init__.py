"""Reading and writing tables: Parquet inputs, delimited text, hourly logs."""
