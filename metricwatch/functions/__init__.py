"""Column expressions: time bucketing, labels, alert text."""
