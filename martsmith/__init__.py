"""Star-schema warehouses, data cleaning, page extraction and text similarity on PySpark."""

__version__ = "0.1.0"
