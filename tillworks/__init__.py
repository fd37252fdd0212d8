"""Retail sales matching and event-window jobs on Apache Spark."""

__version__ = "0.1.0"
