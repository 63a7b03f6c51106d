"""Tillhouse: PySpark data pipelines for an e-commerce lakehouse."""

__version__ = "0.1.0"
