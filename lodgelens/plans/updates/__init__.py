"""Incremental updates to stored tables from later scrapes."""
