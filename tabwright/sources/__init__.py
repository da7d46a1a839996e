"""I/O for Parquet tables, CSV files and job output directories."""
