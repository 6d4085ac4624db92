"""Warehouse loads, slowly changing dimensions and data marts on Apache Spark."""

__version__ = "0.2.0"
