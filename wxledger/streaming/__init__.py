"""Structured Streaming jobs over landed deliveries and the fetch log."""
