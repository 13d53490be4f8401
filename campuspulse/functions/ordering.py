"""Total orders used to pick the newest row of a key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Columns compared last (descending, nulls last) when every ordering key ties.
TIE_BREAK_COLUMNS = ("min_value", "max_value", "window_start", "window_end", "anomaly_flag", "anomaly_type")
_TIE_BREAK_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in TIE_BREAK_COLUMNS)


def _tie_break() -> tuple[Column, ...]:
    """Remaining columns, so that only identical rows can tie."""
    return tuple(F.col(c).desc_nulls_last() for c in TIE_BREAK_COLUMNS)


def reading_order() -> tuple[Column, ...]:
    """Reading order: newest window first, ties broken so the choice never
    depends on file or partition order."""
    return (
        F.col("ts").desc_nulls_last(),
        F.col("sample_count").desc_nulls_last(),
        F.col("building_id").asc_nulls_last(),
        F.col("created_at").desc_nulls_last(),
        F.col("avg_value").desc_nulls_last(),
    ) + _tie_break()


def reading_order_any_sensor() -> tuple[Column, ...]:
    """Reading order with the sensor type as second key, for "newest reading
    of any sensor type" questions."""
    return (
        F.col("ts").desc_nulls_last(),
        F.col("sensor_type").asc_nulls_last(),
        F.col("sample_count").desc_nulls_last(),
        F.col("building_id").asc_nulls_last(),
        F.col("created_at").desc_nulls_last(),
        F.col("avg_value").desc_nulls_last(),
    ) + _tie_break()


READING_ORDER_SQL = ("ts DESC NULLS LAST, sample_count DESC NULLS LAST, building_id ASC NULLS LAST, "
                     "created_at DESC NULLS LAST, avg_value DESC NULLS LAST, " + _TIE_BREAK_SQL)
READING_ORDER_ANY_SENSOR_SQL = ("ts DESC NULLS LAST, sensor_type ASC NULLS LAST, sample_count DESC NULLS LAST, "
                                "building_id ASC NULLS LAST, created_at DESC NULLS LAST, avg_value DESC NULLS LAST, "
                                + _TIE_BREAK_SQL)
