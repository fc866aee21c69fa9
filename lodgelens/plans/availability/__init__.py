"""Analyses of listing availability."""
