"""Structured Streaming jobs over arriving booking and weather files."""
