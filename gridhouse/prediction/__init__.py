"""Podium prediction: features, classifiers and evaluation against a grid position baseline."""
