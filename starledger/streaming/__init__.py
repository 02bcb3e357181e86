"""Structured Streaming: incremental fact ingestion and live aggregates."""

__all__ = [
]
