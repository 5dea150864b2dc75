"""Structured Streaming jobs over the inspection change feed."""
