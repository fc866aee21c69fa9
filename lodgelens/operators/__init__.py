"""Generic DataFrame operators, independent of the rental domain.

All are designed for skewed data, where one key, location or duplicate group may account for a
large share of the rows.
"""
