"""Delivery analytics on Spark: a dimensional warehouse built from a log of status changes."""

__version__ = "0.1.0"
