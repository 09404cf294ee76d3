"""Structured Streaming jobs over the gate scan log."""
