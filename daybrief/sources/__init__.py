"""Data access for Parquet tables, TSV files, SQL statements and external databases."""
