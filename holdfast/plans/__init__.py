"""Batch jobs that chain operators and publish stage outputs, reports and models to a workspace."""
