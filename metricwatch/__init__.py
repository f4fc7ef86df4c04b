"""metricwatch: product-metric anomaly monitoring on Spark.

Raw feed and messenger events become sliced 15-minute series (active users,
likes, views, messages) plus a daily click-through rate.  Each series gets a
smoothed rolling interquartile-range band; points that leave the band become
alert records (text, dashboard link, chart data) in an idempotent outbox.
The same DataFrame operators serve a point-in-time check, historical replay,
day-over-day comparison and Structured Streaming.
"""

from metricwatch.config import BandParams, DEFAULT_BAND

__all__ = ["BandParams", "DEFAULT_BAND"]
