"""Structured Streaming plumbing: idempotent batch sinks, fan-out and query control."""
