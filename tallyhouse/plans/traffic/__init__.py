"""Fact tables, aggregates and reports for app traffic."""
