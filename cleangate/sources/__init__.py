"""Readers and writers: Parquet tables, landed CSV files, CSV/Parquet/JDBC sinks."""
