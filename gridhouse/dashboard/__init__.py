"""Serving tables for the dashboard."""
