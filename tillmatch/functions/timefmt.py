"""Timestamps read from export text, and the day and time-of-day split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp layouts of the exports.
POS_PAYMENT_FORMAT = "yyyy-MM-dd HH:mm:ss"
SPANISH_EXPORT_FORMAT = "dd/MM/yyyy HH:mm:ss"


def parse_timestamp(c: Column, fmt: str, strict: bool = False) -> Column:
    """Wall-clock text as ``timestamp_ntz``.

    Lenient mode gives null for text that does not fit ``fmt``. The session
    time zone never shifts the value: the zone-aware parser only guards the
    zone-free one, so a time inside a daylight-saving gap stays as written.
    Strict mode fails the job on text that does not fit.
    """
    fits = F.try_to_timestamp(c, F.lit(fmt)).isNotNull()
    parsed = F.to_timestamp_ntz(c, F.lit(fmt))
    if strict:
        return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).when(fits, parsed).otherwise(
            F.raise_error(F.concat(F.lit(f"timestamp does not fit {fmt}: "), c)).cast("timestamp_ntz")
        )
    return F.when(fits, parsed)


def day_of(ts: Column) -> Column:
    return F.to_date(ts)


def time_of(ts: Column) -> Column:
    """Time of day as ``HH:mm:ss`` text, as the clock showed it, in any session time zone."""
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 12, 8)


def minutes_between(later: Column, earlier: Column) -> Column:
    """Whole minutes from ``earlier`` to ``later``, truncated toward zero; 0 if either is null."""
    minutes = F.timestamp_diff("MINUTE", earlier.cast("timestamp_ntz"), later.cast("timestamp_ntz"))
    return F.coalesce(minutes, F.lit(0).cast("bigint"))
