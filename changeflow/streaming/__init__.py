"""Structured Streaming: the checkpointed runner with restart-safe per-batch parts, and the streaming jobs."""
