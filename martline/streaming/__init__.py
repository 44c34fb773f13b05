"""Building blocks of the Structured Streaming services."""
