"""Revenue and ROAS forecasting for multi-channel advertising data, on Apache Spark."""

__version__ = "0.2.0"
