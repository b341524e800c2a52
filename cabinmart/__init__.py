"""Warehouse jobs and analytics for a flight-seat marketplace, written with Spark DataFrames."""

__version__ = "0.1.0"
