"""Evaluation of past model runs from the prediction log."""
