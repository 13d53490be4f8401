"""Live state per room and sensor: the newest window's figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuspulse.operators.readings import first_rows

STATE_COLUMNS = ("room_id", "sensor_type", "last_updated", "avg_value", "min_value", "max_value", "sample_count",
                 "anomaly_flag", "anomaly_type", "building_id")


def round2(col: str) -> F.Column:
    """Half-away-from-zero rounding to 2 decimals of a mean of few-decimal readings.

    A first rounding at 9 decimals removes the binary summation error
    (45.644999999999996 is the mean 45.645); for readings with at most
    three decimals and fewer than two million samples per window the true
    mean is never that close to a rounding boundary, so the result is the
    exact decimal rounding.
    """
    return F.round(F.round(F.col(col), 9), 2)


def state_candidates(readings: DataFrame) -> DataFrame:
    """Windowed readings in state form (two-decimal figures, type only when flagged)."""
    flag = F.coalesce(F.col("anomaly_flag"), F.lit(False))
    return readings.select(
        "room_id", "sensor_type", F.col("window_end").alias("last_updated"),
        round2("avg_value").alias("avg_value"), round2("min_value").alias("min_value"),
        round2("max_value").alias("max_value"), "sample_count", F.col("anomaly_flag"),
        F.when(flag, F.col("anomaly_type")).alias("anomaly_type"), "building_id")


def merge_state(previous: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """The winner per room and sensor: latest window end, then larger count, then building (nulls last).

    A late, older window never replaces a newer one, and the winner
    replaces every field of that sensor, so no stale type survives.
    """
    rows = candidates.select(*STATE_COLUMNS)
    if previous is not None:
        rows = previous.select(*STATE_COLUMNS).unionByName(rows)
    order = [F.col("last_updated").desc_nulls_last(), F.col("sample_count").desc_nulls_last(),
             F.col("building_id").asc_nulls_last(), F.col("avg_value").desc_nulls_last(),
             F.col("min_value").desc_nulls_last(), F.col("max_value").desc_nulls_last()]
    return first_rows(rows, ["room_id", "sensor_type"], order)


def state_rows(state: DataFrame) -> DataFrame:
    """The state table's published columns."""
    return state.select(*STATE_COLUMNS[:-1])


def state_map_view(state: DataFrame) -> DataFrame:
    """One row per room: ``last_updated`` and a map of ``<sensor>_<field>`` to text, empty values skipped."""
    entries = []
    for field in ("avg", "min", "max"):
        entries.append(F.struct(F.concat(F.col("sensor_type"), F.lit(f"_{field}")).alias("k"),
                                F.format_string("%.2f", F.col(f"{field}_value")).alias("v")))
    entries.append(F.struct(F.concat(F.col("sensor_type"), F.lit("_count")).alias("k"),
                            F.col("sample_count").cast("string").alias("v")))
    entries.append(F.struct(F.concat(F.col("sensor_type"), F.lit("_anomaly_flag")).alias("k"),
                            F.when(F.col("anomaly_flag"), "True").otherwise("False").alias("v")))
    entries.append(F.struct(F.concat(F.col("sensor_type"), F.lit("_anomaly_type")).alias("k"),
                            F.col("anomaly_type").alias("v")))
    exploded = state.select("room_id", "last_updated", F.explode(F.array(*entries)).alias("e")).filter(
        F.col("e.v").isNotNull() & (F.col("e.v") != ""))
    return exploded.groupBy("room_id").agg(
        F.max("last_updated").alias("last_updated"),
        F.map_from_entries(F.collect_list(F.struct("e.k", "e.v"))).alias("fields"))
