"""Jobs: each reads the input tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)``; the folder holds one Parquet file
per table (``raw_employees.parquet``, ``column_rules.parquet``, ...).
"""
