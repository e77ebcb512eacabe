"""Demand planning on Apache Spark: forecasts, versioned plans and the reports built on them."""

__version__ = "0.2.0"
