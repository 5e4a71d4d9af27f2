"""End-to-end pipelines across the warehouse layers, and exports to external systems."""
