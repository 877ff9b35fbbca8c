"""Structured Streaming jobs over landed trip files, with checkpoints and
sinks that tolerate replayed micro-batches."""
