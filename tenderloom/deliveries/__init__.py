"""Readers and data quality reports for delivered text files and workbooks."""
