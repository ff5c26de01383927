"""Structured Streaming jobs. Each has a ``start`` function taking a stream and an output directory, plus output readers.

Spark may replay a micro-batch after a failure, so every sink in this package is idempotent.
"""
