"""Schema definitions and I/O for CSV files, raw input lines and persisted tables."""
