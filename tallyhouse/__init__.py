"""Tallyhouse loads spreadsheet report exports into warehouse tables on Apache Spark."""

__version__ = "0.1.0"
