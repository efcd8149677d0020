"""Tollbook: pricing, validation and reporting for payment platform data, built on PySpark."""

__version__ = "0.3.0"
