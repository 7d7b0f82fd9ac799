"""Streaming jobs over the visits topic and their replay-safe sinks."""
