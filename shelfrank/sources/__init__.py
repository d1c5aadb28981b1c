"""Data I/O: declared schemas, source tables, stored tables, CSV files and databases."""
