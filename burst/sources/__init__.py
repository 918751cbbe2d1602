"""Readers: declared tables, CSV files, export lines and workbook folders."""
