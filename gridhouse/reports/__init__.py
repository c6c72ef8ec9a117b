"""Exploratory analysis reports: chart datasets and the text summary."""
