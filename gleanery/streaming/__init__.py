"""Structured Streaming versions of the jobs, with exact results despite late data and restarts."""
