"""Prepare, forecast and score time series from a network of weather stations on Spark."""

__version__ = "0.2.0"
