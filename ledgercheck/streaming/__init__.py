"""Structured Streaming forms of the online path: validation as messages
arrive, a stream that keeps each account's day total itself, alerts and live
counts over the verdict stream, and a dead-letter sink for unreadable
messages."""
