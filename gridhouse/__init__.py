"""A motor-racing data warehouse on Spark: cleaning, a star schema, reports and podium models."""

__version__ = "0.1.0"
