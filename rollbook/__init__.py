"""Rollbook: a Spark data warehouse for multi-district school data."""

__version__ = "0.1.0"
