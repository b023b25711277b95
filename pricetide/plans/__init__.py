"""Batch jobs that chain sources, operators and models to publish tables."""
