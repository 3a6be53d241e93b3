"""Structured Streaming: runners over file streams or topics, and the streaming jobs."""
