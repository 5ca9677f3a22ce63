"""Structured Streaming jobs over trip files arriving in a landing folder."""
