"""Structured Streaming versions of the series, daily CTR and alert jobs."""
