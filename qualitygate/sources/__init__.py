"""Readers and writers: landed tables, CSV files, partitioned Parquet and catalog tables."""
