"""Sentiment analytics for customer reviews on Apache Spark."""

__version__ = "0.1.0"
