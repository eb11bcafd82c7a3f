"""Telecom churn prediction: the billing extract, its incremental updates, and random forests trained on it."""
