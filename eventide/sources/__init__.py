"""Readers: typed event tables, text and CSV files, message logs and catalogs."""
