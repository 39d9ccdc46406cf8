"""Structured Streaming jobs over landing telemetry files."""
