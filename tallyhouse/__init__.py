"""A real-time e-commerce data warehouse on PySpark: dimensions, facts, summaries and the reports built on them."""
