"""A retail order warehouse on PySpark: change extracts, dimensional loads, summaries, reports."""

__version__ = "0.1.0"
