"""Schemas, input readers and output tables."""
