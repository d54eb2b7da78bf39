"""Track, clean and analyse published medicine lists on Apache Spark."""

__version__ = "0.1.0"
