"""Daily inventory and order metrics on Spark, from raw API pages to dashboard pushes."""

__version__ = "0.1.0"
