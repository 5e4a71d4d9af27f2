"""User registration, login and lifecycle analytics."""
