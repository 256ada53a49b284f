"""Batch jobs that read inputs, orchestrate operators and models, and publish tables."""
