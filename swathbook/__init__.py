"""Swathbook builds, syncs, publishes and analyses a satellite product catalogue with Apache Spark."""

__version__ = "0.1.0"
