"""Defaults shared by every job: series identity, band parameters, time span."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone

# Identity of one monitored series.  ``dataset`` is needed because the feed
# and the messenger both have a metric called ``user``.
KEY = ("dataset", "metric", "dimension", "slice")

# Width of an intraday bucket.
BUCKET_SECONDS = 15 * 60
BUCKETS_PER_DAY = 24 * 3600 // BUCKET_SECONDS

# Span in which event times are plausible; earlier or later times come from
# broken device clocks.  Jobs take these as parameters.
VALID_FROM = datetime(2026, 11, 2, tzinfo=timezone.utc)
VALID_TO = datetime(2026, 11, 30, tzinfo=timezone.utc)
START_DAY = date(2026, 11, 2)
END_DAY = date(2026, 11, 29)

# How far behind the newest event a streaming row may arrive and still count.
STREAM_DELAY = "4 days"

# Number of complete days the daily click-through-rate check looks back over.
CTR_LOOKBACK_DAYS = 8

# Dimensions each event table can be sliced by.
FEED_DIMENSIONS = ("os", "country", "source")
MESSAGE_DIMENSIONS = ("os", "country")


@dataclass(frozen=True)
class BandParams:
    """Rolling IQR band: quartiles of the ``n`` preceding points, fences at
    ``a`` interquartile ranges, smoothed by a moving mean of width ``n``."""

    n: int = 5
    a: float = 3.0

    def __post_init__(self) -> None:
        if self.n < 2:
            raise ValueError("band window n must be at least 2")

    @property
    def lead(self) -> int:
        """Points after t in the centred smoothing window."""
        return (self.n - 1) // 2

    @property
    def lag(self) -> int:
        """Points before t in the smoothing window."""
        return self.n // 2


DEFAULT_BAND = BandParams()
