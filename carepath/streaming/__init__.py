"""carepath.streaming."""
