"""Readers and writers: Parquet tables, XLSX workbooks, stored web pages and CSV files."""
