"""Table I/O: Parquet folders, CSV import and export, scratch space and the warehouse."""
