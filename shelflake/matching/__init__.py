"""Exact and similarity matching for titles, products and categories."""
