"""Cleaning, profiling and validation of listings."""
