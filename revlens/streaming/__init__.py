"""Structured Streaming jobs over landed feeds and moderation verdicts."""
