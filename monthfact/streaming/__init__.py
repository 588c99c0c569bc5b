"""Continuous loads of landing files with Structured Streaming."""
