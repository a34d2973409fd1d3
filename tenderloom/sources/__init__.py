"""Readers for Parquet tables, delimited text files and Excel workbooks."""
