"""I/O for input tables, CSV files, published outputs and temporary storage."""
