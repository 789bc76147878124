"""carepath.operators."""
