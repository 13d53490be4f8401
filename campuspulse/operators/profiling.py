"""Profile tables of a model data set's target: the numbers behind the
distribution, pattern, heat-map and correlation charts.

Every function takes a frame with columns ``dataset``, ``timestamp`` and
the target (plus any numeric columns) and returns one table for all data
sets at once, keyed by ``dataset``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuspulse.functions.joins import broadcast_if_small
from campuspulse.functions.stats import equal_width_histogram, exact_quantiles, round_decimal

DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _local(ts: str, time_zone: str) -> Column:
    return F.from_utc_timestamp(F.col(ts), time_zone) if time_zone != "UTC" else F.col(ts)


def _target(target: str) -> Column:
    """The target with NaN treated as missing."""
    return F.when(~F.isnan(target), F.col(target))


def calendar_columns(df: DataFrame, target: str = "total_energy_kwh", time_zone: str = "UTC") -> DataFrame:
    """Hour, weekday name, month, month name, year and date of each row in ``time_zone``."""
    t = _local("timestamp", time_zone)
    return df.select(
        "timestamp", target, F.hour(t).alias("hour"), F.date_format(t, "EEEE").alias("day_of_week"),
        F.month(t).alias("month"), F.date_format(t, "MMM").alias("month_name"), F.year(t).alias("year"),
        F.to_date(t).alias("date"))


def summary_stats(df: DataFrame, target: str) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles, max (4 decimals), missing, rows, time range."""
    v = df.select("dataset", "timestamp", _target(target).alias("_y"))
    base = v.groupBy("dataset").agg(
        F.count("_y").alias("count"), F.avg("_y").alias("mean"), F.stddev_samp("_y").alias("std"),
        F.min("_y").alias("min"), F.max("_y").alias("max"),
        F.count_if(F.col("_y").isNull()).alias("missing"), F.count(F.lit(1)).alias("total_rows"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    q = exact_quantiles(v, ["dataset"], "_y", {"q25": 0.25, "median": 0.5, "q75": 0.75})
    joined = base.join(q, on="dataset", how="left")
    def r(c: str) -> Column:
        return round_decimal(c, 4).alias(c)

    return joined.select("dataset", "count", r("mean"), r("std"), r("min"), r("q25"), r("median"), r("q75"),
                         r("max"), "missing", "total_rows", "first_ts", "last_ts")


def summary_stats_approx(df: DataFrame, target: str, accuracy: int = 10_000) -> DataFrame:
    """Exact moments and counts with sketch quantiles (rank error at most 1/accuracy)."""
    v = df.select("dataset", "timestamp", _target(target).alias("_y"))
    q = F.percentile_approx("_y", [0.25, 0.5, 0.75], accuracy)
    agg = v.groupBy("dataset").agg(
        F.count("_y").alias("count"), F.avg("_y").alias("mean"), F.stddev_samp("_y").alias("std"),
        F.min("_y").alias("min"), q.alias("_q"), F.max("_y").alias("max"),
        F.count_if(F.col("_y").isNull()).alias("missing"), F.count(F.lit(1)).alias("total_rows"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    return agg.select("dataset", "count", "mean", "std", "min", F.col("_q")[0].alias("q25"),
                      F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"), "max", "missing", "total_rows",
                      "first_ts", "last_ts")


def histogram(df: DataFrame, target: str, bins: int = 60) -> DataFrame:
    """Equal-width bins of the non-null target with the overall mean in every row."""
    v = df.select("dataset", _target(target).alias("_y"))
    h = equal_width_histogram(v, ["dataset"], "_y", bins)
    means = v.groupBy("dataset").agg(F.avg("_y").alias("mean"))
    return h.join(means, on="dataset", how="left").select("dataset", "bin", "lo", "hi", "count", "mean")


def box_stats(df: DataFrame, target: str) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and outlier counts."""
    v = df.select("dataset", _target(target).alias("_y")).filter(F.col("_y").isNotNull())
    q = exact_quantiles(v, ["dataset"], "_y", {"q1": 0.25, "median": 0.5, "q3": 0.75}).withColumn(
        "iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    joined = v.join(broadcast_if_small(q), on="dataset", how="inner")
    return joined.groupBy("dataset", "q1", "median", "q3").agg(
        F.min(F.when(F.col("_y") >= lo, F.col("_y"))).alias("lower_whisker"),
        F.max(F.when(F.col("_y") <= hi, F.col("_y"))).alias("upper_whisker"),
        F.count_if(F.col("_y") < lo).alias("outliers_low"),
        F.count_if(F.col("_y") > hi).alias("outliers_high"))


def hourly_pattern(df: DataFrame, target: str, time_zone: str = "UTC") -> DataFrame:
    """Mean target per hour of day present."""
    return df.groupBy("dataset", F.hour(_local("timestamp", time_zone)).alias("hour")).agg(
        F.avg(_target(target)).alias("mean"), F.count(F.lit(1)).alias("rows"))


def weekly_pattern(df: DataFrame, target: str, time_zone: str = "UTC") -> DataFrame:
    """Mean target per weekday, seven rows per data set, Monday first."""
    means = df.groupBy("dataset", F.weekday(_local("timestamp", time_zone)).alias("day_index")).agg(
        F.avg(_target(target)).alias("mean"))
    names = F.array(*[F.lit(d) for d in DAY_NAMES])
    grid = df.select("dataset").distinct().select(
        "dataset", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("day_index"))
    return grid.join(means, on=["dataset", "day_index"], how="left").select(
        "dataset", F.col("day_index").cast("int").alias("day_index"),
        F.element_at(names, F.col("day_index") + 1).alias("day_name"), "mean")


def monthly_trend(df: DataFrame, target: str, time_zone: str = "UTC") -> DataFrame:
    """Mean target per calendar month present, labelled by the month's first day."""
    month = F.trunc(F.to_date(_local("timestamp", time_zone)), "month")
    return df.groupBy("dataset", month.alias("month_start")).agg(
        F.avg(_target(target)).alias("mean"), F.count(F.lit(1)).alias("rows"))


def hour_day_pivot(df: DataFrame, target: str, time_zone: str = "UTC") -> DataFrame:
    """Mean target with hours as rows and one column per weekday."""
    t = _local("timestamp", time_zone)
    pivot = df.select("dataset", F.hour(t).alias("hour"), F.weekday(t).alias("_d"),
                      _target(target).alias("_y")).groupBy("dataset", "hour").pivot(
        "_d", list(range(7))).agg(F.avg("_y"))
    return pivot.select("dataset", "hour", *[F.col(str(i)).alias(DAY_NAMES[i].lower()) for i in range(7)])


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ("dataset",)) -> list[str]:
    """Integer and double columns in table order, skipping names containing 'Unnamed'."""
    kinds = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, kinds) and "Unnamed" not in f.name and f.name not in exclude]


#: What a task works out for each pair of columns, over its rows where both are present.
_PAIR = ("n long, mean_a double, mean_b double, aa double, bb double, ab double, "
         "low_a double, high_a double, low_b double, high_b double")


def _pair_moments(columns: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per data set of a batch and pair of columns: rows, means, centred products and ranges."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = np.tril_indices(columns, -1)
        for batch in batches:
            values = np.column_stack([batch[k + 1].to_numpy(zero_copy_only=False).astype(float) for k in range(columns)])
            names = np.array(batch["dataset"].to_pylist(), dtype=object)
            for name in dict.fromkeys(names.tolist()):
                x = values[names == name]
                there = ~np.isnan(x)
                base = np.where(there.any(axis=0), np.min(x, axis=0, where=there, initial=np.inf), 0.0)
                off, here = np.where(there, x - base, 0.0), there.astype(float)  # offsets keep the products small
                n, sums, squares, products = here.T @ here, off.T @ here, (off * off).T @ here, off.T @ off
                low, high = (np.stack([f(np.where(there[:, k, None] & there, x, empty), axis=0) for k in range(columns)], axis=1)
                             for f, empty in ((np.min, np.inf), (np.max, -np.inf)))
                i, j = (part[n[first, second] > 0] for part in (first, second))
                count = n[i, j]
                yield pa.RecordBatch.from_pydict({
                    "dataset": [name] * len(i), "a": pa.array(i, pa.int32()), "b": pa.array(j, pa.int32()),
                    "n": pa.array(count.astype(np.int64)), "mean_a": base[i] + sums[i, j] / count, "mean_b": base[j] + sums[j, i] / count,
                    "aa": squares[i, j] - sums[i, j] ** 2 / count, "bb": squares[j, i] - sums[j, i] ** 2 / count,
                    "ab": products[i, j] - sums[i, j] * sums[j, i] / count,
                    "low_a": low[i, j], "high_a": high[i, j], "low_b": low[j, i], "high_b": high[j, i]})
    return moments


def _correlations(frame: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``dataset``, ``a`` and ``b`` (places of the columns), ``n`` and ``corr`` of each pair with a common row."""
    parts = frame.mapInArrow(_pair_moments(len(cols)), f"dataset string, a int, b int, {_PAIR}")
    grouped = parts.groupBy("dataset", "a", "b").agg(  # one row for each batch of rows
        F.sum("n").alias("n"), F.collect_list(F.struct("n", "mean_a", "mean_b")).alias("parts"), *(F.sum(c).alias(c) for c in ("aa", "bb", "ab")),
        (F.min("low_a") == F.max("high_a")).alias("same_a"), (F.min("low_b") == F.max("high_b")).alias("same_b"))

    def total(of: Callable[[Column], Column]) -> Column:
        return F.aggregate("parts", F.lit(0.0), lambda sofar, part: sofar + part["n"] * of(part))

    means = grouped.withColumn("_a", total(lambda p: p["mean_a"]) / F.col("n")).withColumn("_b", total(lambda p: p["mean_b"]) / F.col("n"))

    def across(x: str, y: str) -> Column:
        """What the differences between the parts' means add to a centred product."""
        return F.col(x + y) + total(lambda p: (p[f"mean_{x}"] - F.col(f"_{x}")) * (p[f"mean_{y}"] - F.col(f"_{y}")))

    r = F.try_divide(across("a", "b"), F.sqrt(across("a", "a") * across("b", "b")))
    return means.select("dataset", "a", "b", "n", F.when(~F.col("same_a") & ~F.col("same_b"), r).alias("corr"))


def correlation_matrix(df: DataFrame, target: str, max_columns: int = 20, keep: int = 15) -> DataFrame:
    """Pairwise Pearson correlations (strict lower triangle) in long form.

    Columns are the numeric columns in table order plus hour, month and year.
    Each pair uses the rows where both are non-null; a constant column gives
    null.  Tasks add up all pairs of columns at once and hand on one row for
    each pair and batch of rows.
    """
    cols = [*numeric_columns(df), "hour", "month", "year"]
    times = {"hour": F.hour, "month": F.month, "year": F.year}
    frame = df.select("dataset", *[(times[c]("timestamp") if c in times else F.col(c)).cast("double").alias(c) for c in cols])
    stats = _correlations(frame, cols)
    if len(cols) > max_columns:
        at = cols.index(target)
        strength = {r.a + r.b - at: r.s for r in stats.filter((F.col("a") == at) | (F.col("b") == at)).groupBy("a", "b").agg(
            F.max(F.abs("corr")).alias("s")).collect()}
        ranked = sorted((k for k in range(len(cols)) if k != at), key=lambda k: -1.0 if strength.get(k) is None else strength[k], reverse=True)
        chosen = sorted([*ranked[:keep - 1], at])
        stats = stats.filter(F.col("a").isin(chosen) & F.col("b").isin(chosen))
    else:
        chosen = [*range(len(cols))]
    # Pairs without a common row are there too, with a count of zero.
    pairs = F.explode(F.array(*(F.struct(F.lit(i).alias("a"), F.lit(j).alias("b"), F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"))
                                for i in chosen for j in chosen if j < i))).alias("p")
    every = df.select("dataset").distinct().select("dataset", pairs).select("dataset", "p.*")
    return every.join(stats, ["dataset", "a", "b"], "left").select("dataset", "col_a", "col_b", "corr", F.coalesce("n", F.lit(0)).alias("n"))


def weekend_comparison(df: DataFrame, target: str, bins: int = 50) -> DataFrame:
    """Mean and an own-range histogram of the target for weekday (0) and weekend (1) rows."""
    v = df.filter(F.col("is_weekend").isin(0, 1)).select(
        "dataset", F.col("is_weekend").cast("int").alias("is_weekend"), _target(target).alias("_y"))
    h = equal_width_histogram(v, ["dataset", "is_weekend"], "_y", bins)
    means = v.groupBy("dataset", "is_weekend").agg(F.avg("_y").alias("group_mean"))
    return h.join(means, on=["dataset", "is_weekend"], how="left").select(
        "dataset", "is_weekend", "bin", "lo", "hi", "count", "group_mean")
