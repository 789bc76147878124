"""carepath.plans."""
