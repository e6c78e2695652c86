"""Audience measurement for set-top-box viewing logs, on Apache Spark."""

__version__ = "0.1.0"
