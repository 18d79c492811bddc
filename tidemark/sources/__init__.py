"""Readers of message logs, byte streams and relational tables."""
