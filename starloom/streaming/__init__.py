"""Structured Streaming versions of the web-log load and the B2C fact load."""
