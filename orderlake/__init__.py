"""Order analytics on Spark: builds data lake layers and a sales model from CSV exports and a message topic."""

__version__ = "0.1.0"
