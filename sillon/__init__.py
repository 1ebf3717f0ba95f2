"""Sillon: weather, soil, yield and market analytics for networks of farms, on Apache Spark."""

__version__ = "0.1.0"
