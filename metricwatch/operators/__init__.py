"""DataFrame -> DataFrame operators: scans, slicing, series, bands, verdicts."""
