"""Structured Streaming jobs: the same operators as batch, run in micro-batches with checkpoints."""
