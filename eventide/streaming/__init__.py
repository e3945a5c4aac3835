"""Structured Streaming forms of the jobs: state, watermarks, checkpoints and idempotent sinks."""
