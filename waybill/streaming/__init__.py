"""Streaming jobs over file feeds; Spark keeps their state and progress."""
