"""Spark pipelines to extract, clean, load, audit and analyse drug safety reports."""

__version__ = "0.1.0"
