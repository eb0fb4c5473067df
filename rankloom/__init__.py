"""Feature engineering, training and evaluation for click prediction, as Spark jobs."""

__version__ = "0.1.0"
