"""Load, store and analyse ad-server logs with PySpark."""

__version__ = "0.1.0"
