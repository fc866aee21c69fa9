"""Ingestion of delivered files into tables, and export of tables to files."""
