"""Operators that transform DataFrames or fit parameters from them. They take column names, not datasets."""
