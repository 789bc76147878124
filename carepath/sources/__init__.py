"""carepath.sources."""
