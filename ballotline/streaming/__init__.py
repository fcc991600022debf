"""Structured Streaming jobs: each a function of sources, sinks and checkpoints."""
