"""Dimension tables and the CDC log that keeps them up to date."""
