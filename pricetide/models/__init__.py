"""Demand models, fitted for all products in one pass."""
