"""Structured Streaming jobs. Queries started by `start_*` functions resume from checkpoints."""
