"""Geospatial analysis of listings and prices."""
