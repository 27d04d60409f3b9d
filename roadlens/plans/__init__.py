"""Queries over the crash tables. Each returns a DataFrame without publishing it."""
