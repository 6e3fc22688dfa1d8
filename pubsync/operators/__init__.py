"""Reusable DataFrame transformations, from generic joins to reporting pipeline steps."""
