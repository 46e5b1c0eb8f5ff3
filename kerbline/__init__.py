"""Load, audit and analyse road collision records with PySpark."""

__version__ = "0.1.0"
