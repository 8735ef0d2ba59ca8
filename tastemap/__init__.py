"""Business similarity, rating prediction and recommendations on Apache Spark."""

__version__ = "0.3.0"
