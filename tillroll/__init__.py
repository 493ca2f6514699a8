"""Sales analytics on PySpark: from raw order files to a warehouse, data marts and reports."""

__version__ = "0.1.0"
