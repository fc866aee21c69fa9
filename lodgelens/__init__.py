"""Analytics for short-term-rental data on Apache Spark."""

__version__ = "0.1.0"
