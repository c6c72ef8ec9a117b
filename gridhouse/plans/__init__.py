"""Logical plans shared by all analyses: the star schema and the views over it."""
