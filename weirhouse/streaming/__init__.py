"""Structured Streaming utilities: message logs, triggers, restartable sinks and deduplication."""
