"""Analyses, organized into one package per subject area.

In each package, ``jobs`` contains the entry points, which take a SparkSession and a data directory.
The other modules implement the DataFrame transformations, and the ``.sql`` files specify the
expected job results.
"""
