"""Batch jobs that chain operators and save their results."""
