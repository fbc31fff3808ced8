"""Next-hour demand forecasting for many series at once, on Apache Spark."""

__version__ = "0.1.0"
