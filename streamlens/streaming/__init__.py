"""Structured Streaming forms: sinks, snapshot commits and keyed state."""
