"""Abusive post detection: text features, logistic regression on labelled tweets, and scoring of the unlabelled feed."""
