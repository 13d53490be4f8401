"""Profiling jobs over the three model data sets (energy, canteen, library).

All data sets are profiled in one pass: their rows are stacked with a
``dataset`` column and a common ``target`` column.  ``*_SQL`` constants are
DuckDB oracles.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.operators import profiling as ops
from campuspulse.plans.modeling import ENERGY_INPUT_CTE, SPACE_INPUT_CTE, read_energy, read_space
from campuspulse.session import run_dir
from campuspulse.sources.tables import Tables


def model_targets(spark: SparkSession, base: str) -> DataFrame:
    """dataset, timestamp, target and is_weekend of every energy, canteen and library row."""
    energy = read_energy(spark, base).select(
        F.lit("energy").alias("dataset"), "timestamp", F.col("total_energy_kwh").alias("target"), "is_weekend")
    space = read_space(spark, base).filter(F.col("dataset").isin("canteen", "library")).select(
        "dataset", "timestamp", F.col("avg").alias("target"), "is_weekend")
    return energy.unionByName(space)


# --- oracle SQL ----------------------------------------------------------------------------------

TARGETS_CTE = ENERGY_INPUT_CTE + ", " + SPACE_INPUT_CTE + """,
targets AS (
  SELECT 'energy' AS dataset, timestamp, CASE WHEN NOT isnan(total_energy_kwh) THEN total_energy_kwh END AS target,
         is_weekend FROM energy
  UNION ALL
  SELECT dataset, timestamp, CASE WHEN NOT isnan(avg) THEN avg END, is_weekend
  FROM space WHERE dataset IN ('canteen', 'library')
)"""

CALENDAR_COLUMNS_SQL = """
SELECT timestamp, total_energy_kwh, hour(timestamp) AS hour, strftime(timestamp, '%A') AS day_of_week,
       month(timestamp) AS month, strftime(timestamp, '%b') AS month_name, year(timestamp) AS year,
       CAST(timestamp AS DATE) AS date
FROM energy_usage
"""



def _r4(expr: str) -> str:
    return f"round(CAST(round({expr}, 9) AS DECIMAL(38, 9)), 4)::DOUBLE"


SUMMARY_STATS_SQL = "WITH " + TARGETS_CTE + f"""
SELECT dataset, count(target) AS count, {_r4('avg(target)')} AS mean, {_r4('stddev_samp(target)')} AS std,
       {_r4('min(target)')} AS min, {_r4('quantile_cont(target, 0.25)')} AS q25,
       {_r4('quantile_cont(target, 0.5)')} AS median, {_r4('quantile_cont(target, 0.75)')} AS q75,
       {_r4('max(target)')} AS max, count(*) FILTER (WHERE target IS NULL) AS missing, count(*) AS total_rows,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM targets GROUP BY dataset
"""


def _histogram_sql(groups: str, bins: int) -> str:
    return f"""
vals AS (SELECT {groups}, target AS y FROM targets WHERE target IS NOT NULL),
b0 AS (SELECT {groups}, min(y) AS mn, max(y) AS mx FROM vals GROUP BY ALL),
b AS (SELECT {groups}, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM b0),
bw AS (SELECT *, (hi - lo) / {bins} AS w FROM b),
i0 AS (SELECT v.*, bw.lo, bw.hi, bw.w,
              least(greatest(floor((v.y - bw.lo) / bw.w)::INTEGER, 0), {bins - 1}) AS i
       FROM vals v JOIN bw USING ({groups})),
i1 AS (SELECT *, CASE WHEN y < (CASE WHEN i >= {bins} THEN hi ELSE lo + i * w END) THEN i - 1 ELSE i END AS j
       FROM i0),
i2 AS (SELECT *, CASE WHEN y >= (CASE WHEN j + 1 >= {bins} THEN hi ELSE lo + (j + 1) * w END) AND j <> {bins - 1}
                      THEN j + 1 ELSE j END AS k FROM i1),
counts AS (SELECT {groups}, k + 1 AS bin, count(*) AS cnt FROM i2 GROUP BY ALL),
grid AS (SELECT {groups}, lo, hi, w, unnest(range(1, {bins + 1})) AS bin FROM bw),
hist AS (
  SELECT {', '.join('g.' + g.strip() for g in groups.split(','))}, g.bin::INTEGER AS bin, g.lo + (g.bin - 1) * g.w AS lo,
         CASE WHEN g.bin = {bins} THEN g.hi ELSE g.lo + g.bin * g.w END AS hi, coalesce(c.cnt, 0) AS count
  FROM grid g LEFT JOIN counts c USING ({groups}, bin)
)"""


HISTOGRAM_SQL = "WITH " + TARGETS_CTE + "," + _histogram_sql("dataset", 60) + """
SELECT h.dataset, h.bin, h.lo, h.hi, h.count, m.mean
FROM hist h JOIN (SELECT dataset, avg(target) AS mean FROM targets GROUP BY dataset) m USING (dataset)
"""

WEEKEND_COMPARISON_SQL = ("WITH " + TARGETS_CTE.replace(
    "is_weekend FROM energy", "is_weekend FROM energy WHERE is_weekend IN (0, 1)").replace(
    "WHERE dataset IN ('canteen', 'library')", "WHERE dataset IN ('canteen', 'library') AND is_weekend IN (0, 1)")
    + "," + _histogram_sql("dataset, is_weekend", 50) + """
SELECT h.dataset, h.is_weekend, h.bin, h.lo, h.hi, h.count, m.group_mean
FROM hist h JOIN (SELECT dataset, is_weekend, avg(target) AS group_mean FROM targets GROUP BY ALL) m
  USING (dataset, is_weekend)
""")

BOX_STATS_SQL = "WITH " + TARGETS_CTE + """,
q AS (SELECT dataset, quantile_cont(target, 0.25) AS q1, quantile_cont(target, 0.5) AS median,
             quantile_cont(target, 0.75) AS q3 FROM targets WHERE target IS NOT NULL GROUP BY dataset)
SELECT t.dataset, q.q1, q.median, q.q3,
       min(t.target) FILTER (WHERE t.target >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(t.target) FILTER (WHERE t.target <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE t.target < q.q1 - 1.5 * (q.q3 - q.q1)) AS outliers_low,
       count(*) FILTER (WHERE t.target > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers_high
FROM targets t JOIN q USING (dataset) WHERE t.target IS NOT NULL
GROUP BY t.dataset, q.q1, q.median, q.q3
"""

HOURLY_PATTERN_SQL = "WITH " + TARGETS_CTE + """
SELECT dataset, hour(timestamp) AS hour, avg(target) AS mean, count(*) AS rows FROM targets GROUP BY ALL
"""

WEEKLY_PATTERN_SQL = "WITH " + TARGETS_CTE + """,
grid AS (SELECT DISTINCT dataset, unnest(range(0, 7)) AS day_index FROM targets),
m AS (SELECT dataset, isodow(timestamp) - 1 AS day_index, avg(target) AS mean FROM targets GROUP BY ALL)
SELECT g.dataset, g.day_index::INTEGER AS day_index,
       ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][g.day_index + 1] AS day_name,
       m.mean
FROM grid g LEFT JOIN m USING (dataset, day_index)
"""

MONTHLY_TREND_SQL = "WITH " + TARGETS_CTE + """
SELECT dataset, CAST(date_trunc('month', timestamp) AS DATE) AS month_start, avg(target) AS mean, count(*) AS rows
FROM targets GROUP BY ALL
"""

HOUR_DAY_PIVOT_SQL = "WITH " + TARGETS_CTE + """
SELECT dataset, hour(timestamp) AS hour,
""" + ",\n".join(f"       avg(target) FILTER (WHERE isodow(timestamp) = {i + 1}) AS {d.lower()}"
                 for i, d in enumerate(ops.DAY_NAMES)) + """
FROM targets GROUP BY ALL
"""


def _corr_sql(dataset: str, source: str, cols: list[str]) -> str:
    parts = []
    for i in range(len(cols)):
        for j in range(i):
            a, b = cols[i], cols[j]
            parts.append(
                f"SELECT '{dataset}' AS dataset, '{a}' AS col_a, '{b}' AS col_b, "
                f"CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) * regr_syy({a}, {b}) > 0 "
                f"THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END AS corr, "
                f"regr_count({a}, {b}) AS n FROM {source}")
    return "\nUNION ALL ".join(parts)


_ENERGY_NUM = ["is_weekend", "avg_temperature", "occupancy_total", "total_energy_kwh", "hour", "month", "year"]
_SPACE_NUM = ["is_weekend", "min", "max", "stddev", "sum_avg", "count", "avg", "hour", "month", "year"]

CORRELATION_MATRIX_SQL = "WITH " + ENERGY_INPUT_CTE + ", " + SPACE_INPUT_CTE + """,
e AS (SELECT is_weekend::DOUBLE AS is_weekend, avg_temperature, occupancy_total, total_energy_kwh,
             hour(timestamp)::DOUBLE AS hour, month(timestamp)::DOUBLE AS month, year(timestamp)::DOUBLE AS year
      FROM energy),
c AS (SELECT is_weekend::DOUBLE AS is_weekend, min, max, stddev, sum_avg, count::DOUBLE AS count, avg,
             hour(timestamp)::DOUBLE AS hour, month(timestamp)::DOUBLE AS month, year(timestamp)::DOUBLE AS year
      FROM space WHERE dataset = 'canteen'),
l AS (SELECT is_weekend::DOUBLE AS is_weekend, min, max, stddev, sum_avg, count::DOUBLE AS count, avg,
             hour(timestamp)::DOUBLE AS hour, month(timestamp)::DOUBLE AS month, year(timestamp)::DOUBLE AS year
      FROM space WHERE dataset = 'library')
""" + "\nUNION ALL ".join([_corr_sql("energy", "e", _ENERGY_NUM), _corr_sql("canteen", "c", _SPACE_NUM),
                           _corr_sql("library", "l", _SPACE_NUM)])


# --- jobs -------------------------------------------------------------------------------------------

def calendar_columns(spark: SparkSession, base: str, time_zone: str = "UTC") -> DataFrame:
    """Calendar columns of each energy row in ``time_zone``."""
    return ops.calendar_columns(read_energy(spark, base), "total_energy_kwh", time_zone)


def summary_stats(spark: SparkSession, base: str) -> DataFrame:
    return ops.summary_stats(model_targets(spark, base), "target")


def histogram(spark: SparkSession, base: str, bins: int = 60) -> DataFrame:
    return ops.histogram(model_targets(spark, base), "target", bins)


def box_stats(spark: SparkSession, base: str) -> DataFrame:
    return ops.box_stats(model_targets(spark, base), "target")


def hourly_pattern(spark: SparkSession, base: str, time_zone: str = "UTC") -> DataFrame:
    return ops.hourly_pattern(model_targets(spark, base), "target", time_zone)


def weekly_pattern(spark: SparkSession, base: str, time_zone: str = "UTC") -> DataFrame:
    return ops.weekly_pattern(model_targets(spark, base), "target", time_zone)


def monthly_trend(spark: SparkSession, base: str, time_zone: str = "UTC") -> DataFrame:
    return ops.monthly_trend(model_targets(spark, base), "target", time_zone)


def hour_day_pivot(spark: SparkSession, base: str, time_zone: str = "UTC") -> DataFrame:
    return ops.hour_day_pivot(model_targets(spark, base), "target", time_zone)


def weekend_comparison(spark: SparkSession, base: str) -> DataFrame:
    return ops.weekend_comparison(model_targets(spark, base), "target")


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise correlations of each data set's own numeric columns."""
    energy = read_energy(spark, base).withColumn("dataset", F.lit("energy"))
    out = ops.correlation_matrix(energy, "total_energy_kwh")
    space = read_space(spark, base)
    for ds in ("canteen", "library"):
        out = out.unionByName(ops.correlation_matrix(space.filter(F.col("dataset") == ds), "avg"))
    return out


def summary_stats_approx(spark: SparkSession, base: str) -> DataFrame:
    """Summary statistics with sketch quantiles for the model data sets and for stored readings
    per sensor type (data set ``sensor_readings/<sensor_type>``)."""
    readings = Tables(spark, base).sensor_readings.select(
        F.concat(F.lit("sensor_readings/"), F.col("sensor_type")).alias("dataset"), F.col("ts").alias("timestamp"), F.col("avg_value").alias("target"))
    models = model_targets(spark, base).drop("is_weekend")
    return ops.summary_stats_approx(models.unionByName(readings), "target")


def eda_profile_run(spark: SparkSession, base: str) -> DataFrame:
    """Write every profile table for the three model data sets; return an index of what was written.

    The index has one row per table: its name, row count and folder, plus
    the data sets' shape and time range in the ``shape`` table.
    """
    target = run_dir(spark, "profile")
    # Nine tables read the same stacked targets: read and clean the exports once.
    targets = model_targets(spark, base).persist(StorageLevel.MEMORY_AND_DISK)
    shape = targets.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    tables = {
        "shape": shape,
        "summary_stats": ops.summary_stats(targets, "target"),
        "histogram": ops.histogram(targets, "target"),
        "box_stats": ops.box_stats(targets, "target"),
        "hourly_pattern": ops.hourly_pattern(targets, "target"),
        "weekly_pattern": ops.weekly_pattern(targets, "target"),
        "monthly_trend": ops.monthly_trend(targets, "target"),
        "hour_day_pivot": ops.hour_day_pivot(targets, "target"),
        "weekend_comparison": ops.weekend_comparison(targets, "target"),
        "correlation_matrix": correlation_matrix(spark, base),
    }
    index = []
    for name, df in tables.items():
        path = os.path.join(target, name)
        df.write.mode("errorifexists").parquet(path)
        index.append((name, path))
    paths = spark.createDataFrame(index, "table_name string, path string")
    counted = None
    for name, path in index:
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        counted = c if counted is None else counted.unionByName(c)
    targets.unpersist()
    return paths.join(counted, on="table_name", how="inner")
