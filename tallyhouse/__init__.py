"""Retail inventory, feature engineering and model jobs on Apache Spark."""

__version__ = "0.1.0"
