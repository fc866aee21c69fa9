"""Analyses of listing amenities."""
