"""Keyword extraction from descriptions and reviews."""
