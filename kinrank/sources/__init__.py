"""I/O for Parquet tables, text files, versioned output and scratch storage."""
