"""Exceptions that make a job fail fast on invalid input."""


class InvalidInput(ValueError):
    """Raised when an input table violates a requirement, such as its schema or a key constraint."""
