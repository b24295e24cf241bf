"""Structured Streaming jobs: checkpointed file and topic streams around the batch plans."""
