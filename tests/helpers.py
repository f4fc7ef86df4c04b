"""Small helpers shared by the tests."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

SERIES_SCHEMA = "dataset string, metric string, dimension string, slice string, bucket timestamp, value double"
FEED_SCHEMA = ("time timestamp, user_id bigint, post_id bigint, action string, os string, country string, "
               "city string, source string")
MESSAGE_SCHEMA = ("time timestamp, user_id bigint, reciever_id bigint, os string, country string, city string, "
                  "source string")

BASE = datetime(2026, 11, 10)


def series_rows(name: str, values, start: datetime = BASE):
    return [("t", name, "d", "s", start + timedelta(minutes=15 * i), None if v is None else float(v))
            for i, v in enumerate(values)]


def norm(v, places: int = 6):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def normalized(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
