"""Batch and streaming analytics for electric freight fleets, on PySpark."""
