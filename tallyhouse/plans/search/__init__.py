"""Search analytics."""
