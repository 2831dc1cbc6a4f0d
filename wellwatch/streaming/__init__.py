"""Structured Streaming jobs. Each eventually produces the same tables as its batch equivalent."""
