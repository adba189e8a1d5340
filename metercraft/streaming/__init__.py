"""The message stream and the Structured Streaming jobs."""
