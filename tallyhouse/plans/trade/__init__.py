"""Fact tables, aggregates and reports for carts, orders, payments and comments."""
