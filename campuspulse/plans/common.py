"""Helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def utc(value: dt.datetime | str) -> dt.datetime:
    """The time as an aware UTC time; text or a time without a zone is read as UTC, whatever the driver's own zone."""
    value = dt.datetime.fromisoformat(value) if isinstance(value, str) else value
    return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value.astimezone(dt.timezone.utc)


def resolve_as_of(df: DataFrame, column: str, as_of: dt.datetime | str | None) -> dt.datetime:
    """``as_of`` in UTC, or the newest value of ``column`` when it is None.

    The fallback is one aggregate over a single pruned column; the result
    is a literal, so the filters that use it push down to the scan.
    """
    if as_of is not None:
        return utc(as_of)
    micros = df.agg(F.unix_micros(F.max(F.col(column).cast("timestamp")))).first()[0]
    if micros is None:
        raise ValueError(f"cannot derive as_of: {column} has no values")
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def ts_lit(value: dt.datetime) -> F.Column:
    """A timestamp literal in the session time zone (UTC)."""
    return F.lit(value).cast("timestamp")
