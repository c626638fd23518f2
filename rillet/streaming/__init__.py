"""Structured Streaming forms of the operators: keyed state, idempotent table writes, windows."""
