"""Structured Streaming jobs: restartable materialization, keyed state, dedup and generated streams."""
