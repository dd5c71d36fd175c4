"""Readers and writers: Parquet inputs, CSV, extract lines, catalog tables, JDBC."""
