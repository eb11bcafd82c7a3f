"""Data cleaning, profiling, feature engineering, model training and evaluation on Apache Spark."""

__version__ = "0.1.0"
