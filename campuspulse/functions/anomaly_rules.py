"""Threshold rules that flag a window mean as an anomaly."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Rule(NamedTuple):
    sensor_type: str
    op: str          # ">" or "<", strict
    threshold: float
    anomaly_type: str


#: The application's fixed threshold rules, tried in this order; the first
#: rule whose sensor type matches exactly and whose strict comparison holds
#: names the anomaly.  Any other sensor type is never flagged.
DEFAULT_RULES: tuple[Rule, ...] = (
    Rule("temperature", ">", 30.0, "TEMP_HIGH"),
    Rule("temperature", "<", 16.0, "TEMP_LOW"),
    Rule("humidity", ">", 90.0, "HUMIDITY_HIGH"),
    Rule("humidity", "<", 15.0, "HUMIDITY_LOW"),
    Rule("pressure", ">", 1040.0, "PRESSURE_HIGH"),
    Rule("pressure", "<", 985.0, "PRESSURE_LOW"),
    Rule("vibration", ">", 15.0, "VIBRATION_SPIKE"),
    Rule("occupancy", ">", 120.0, "OVERCAPACITY"),
)


def anomaly_type(sensor_type: Column | str, value: Column | str,
                 rules: Sequence[Rule] = DEFAULT_RULES) -> Column:
    """First matching rule's anomaly type, else null.

    Spark orders NaN above every number, so a NaN mean takes the high rule;
    a null mean matches nothing.
    """
    sensor = F.col(sensor_type) if isinstance(sensor_type, str) else sensor_type
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for rule in rules:
        hit = v > F.lit(rule.threshold) if rule.op == ">" else v < F.lit(rule.threshold)
        cond = (sensor == F.lit(rule.sensor_type)) & hit
        expr = F.when(cond, F.lit(rule.anomaly_type)) if expr is None else expr.when(cond, F.lit(rule.anomaly_type))
    return expr if expr is not None else F.lit(None).cast("string")


def rules_sql_case(sensor_col: str, value_col: str, rules: Sequence[Rule] = DEFAULT_RULES) -> str:
    """The same rule chain as a SQL ``CASE`` expression."""
    arms = " ".join(
        f"WHEN {sensor_col} = '{r.sensor_type}' AND {value_col} {r.op} {r.threshold} THEN '{r.anomaly_type}'"
        for r in rules)
    return f"CASE {arms} END"
