"""Stable identifiers derived from natural keys, so replays give the same id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _field(c: Column) -> Column:
    """Length-prefixed text of one key part ('-' for null), so that the
    joined key text is unambiguous whatever the values contain."""
    text = c.cast("string")
    return F.when(c.isNull(), F.lit("-")).otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text))


def key_text(*cols: Column) -> Column:
    """Unambiguous text of a composite key; timestamps as epoch microseconds."""
    parts = []
    for c in cols:
        parts.append(_field(c))
    return F.concat_ws("|", *parts)


def uuid_from_key(*cols: Column) -> Column:
    """A lower-case UUID-shaped id: the MD5 of the key text, hyphenated 8-4-4-4-12."""
    h = F.md5(key_text(*cols))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def ts_key(c: str) -> Column:
    """A timestamp as an exact key part (epoch microseconds)."""
    return F.unix_micros(F.col(c))


def uuid_sql(*exprs: str) -> str:
    """The same id as :func:`uuid_from_key` in DuckDB SQL (timestamps passed as epoch_us)."""
    parts = [f"CASE WHEN ({e}) IS NULL THEN '-' ELSE length(CAST({e} AS VARCHAR)) || ':' || CAST({e} AS VARCHAR) END"
             for e in exprs]
    h = "md5(concat_ws('|', " + ", ".join(parts) + "))"
    return (f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' || "
            f"substr({h}, 17, 4) || '-' || substr({h}, 21, 12))")
