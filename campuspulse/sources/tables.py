"""Named Parquet tables under one base folder.

Every stored table of the application lives as ``<base>/<name>.parquet``
(a file or a folder of files).  Readers go through :func:`read_table` so
column pruning and filter pushdown reach the Parquet scan untouched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

#: The application's stored tables.
TABLES = (
    "sensor_messages", "sensor_readings", "buildings", "rooms", "node_status",
    "alerts", "ml_predictions", "academic_terms", "calendar_events", "holidays",
    "energy_usage", "space_usage", "subscriptions",
)


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


#: Session settings every job needs.  The stored times are UTC instants and
#: every day, hour and window is a UTC one.  JSON expression pruning is off:
#: it would split the one parse of a payload into one parse per extracted
#: field (the decode step reads nine fields and filters on four), which
#: tripled the cost of decoding.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.optimizer.enableJsonExpressionOptimization": "false",
}


def ensure_utc(spark: SparkSession) -> None:
    """Apply :data:`JOB_SETTINGS` to the session."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy access to the stored tables of one base folder: ``Tables(spark, base).rooms``."""

    def __init__(self, spark: SparkSession, base: str):
        ensure_utc(spark)
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
