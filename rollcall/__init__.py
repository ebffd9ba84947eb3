"""Collect, load, audit and report on user profiles with Apache Spark."""

__version__ = "0.1.0"
