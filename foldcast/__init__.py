"""Feature engineering, validation, training, blending and evaluation on Spark DataFrames."""

__version__ = "0.1.0"
