"""Alert text and links, built from SQL string functions (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals(c: Column) -> Column:
    """Fixed two decimals, no thousands separator, half-even rounding of the
    exact binary value (Java ``DecimalFormat`` semantics); 'nan' for NULL."""
    return F.coalesce(F.call_function("format_number", c, F.lit("0.00")), F.lit("nan"))


def percent(c: Column) -> Column:
    """Fraction as a percentage with two decimals, without the % sign."""
    return two_decimals(c * F.lit(100.0))


def intraday_alert_text(metric: Column, dimension: Column, slice_: Column, value: Column,
                        deviation: Column, mention: Column) -> Column:
    """'M by D=S: value V, deviation from previous P%' plus ' mention'."""
    body = F.concat(metric, F.lit(" by "), dimension, F.lit("="), slice_, F.lit(": value "),
                    two_decimals(value), F.lit(", deviation from previous "), percent(deviation), F.lit("%"))
    return F.when(mention.isNull(), body).otherwise(F.concat(body, F.lit(" "), mention))


def day_ago_alert_text(metric: Column, dimension: Column, slice_: Column, value: Column,
                       deviation: Column, mention: Column) -> Column:
    """'M by D=S: value V, deviation from a day ago P%' plus ' mention'."""
    body = F.concat(metric, F.lit(" by "), dimension, F.lit("="), slice_, F.lit(": value "),
                    two_decimals(value), F.lit(", deviation from a day ago "), percent(deviation), F.lit("%"))
    return F.when(mention.isNull(), body).otherwise(F.concat(body, F.lit(" "), mention))


def daily_alert_text(metric: Column, value: Column, deviation: Column) -> Column:
    """'ctr: value V, deviation from previous P%' (the daily form has no slice)."""
    return F.concat(metric, F.lit(": value "), two_decimals(value),
                    F.lit(", deviation from previous "), percent(deviation), F.lit("%"))


def markdown_link(caption: Column, url: Column) -> Column:
    """'[caption](url)', both inserted unchanged."""
    return F.concat(F.lit("["), caption, F.lit("]("), url, F.lit(")"))


def silence_text(metric: Column, dimension: Column, slice_: Column, since: Column, last_value: Column, mention: Column) -> Column:
    """'M by D=S: no events since dd-MM, HH:mm, last value V' plus ' mention'."""
    body = F.concat(metric, F.lit(" by "), dimension, F.lit("="), slice_, F.lit(": no events since "), since,
                    F.lit(", last value "), two_decimals(last_value))
    return F.when(mention.isNull(), body).otherwise(F.concat(body, F.lit(" "), mention))
