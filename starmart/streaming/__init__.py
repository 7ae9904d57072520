"""Structured Streaming forms of landing pages and keeping history."""

from starmart.streaming.jobs import refresh_lifecycle, stream_scd2, stream_upsert

__all__ = ["stream_upsert", "stream_scd2", "refresh_lifecycle"]
