"""Readers and writers for Parquet, TSV, GeoJSON and incrementally updated tables."""
