"""Distributed statistics: exact interpolated quantiles and equal-width bins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuspulse.functions.joins import broadcast_if_small
from campuspulse.session import shared_dir


def round_decimal(col: Column | str, digits: int) -> Column:
    """Half-away-from-zero rounding of the decimal value a double approximates.

    Rounding first at 9 decimals removes binary arithmetic noise (a mean or
    an interpolated quantile of few-decimal data that is exactly on a
    rounding tie must not round down because it came out as ...4999999).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(F.round(c, 9), digits)


def _interpolate(name: str, p: float, lo_v: Column, hi_v: Column, n: Column) -> Column:
    pos = F.lit(float(p)) * (n - 1)
    frac = pos - F.floor(pos)
    return F.when(frac == 0, lo_v).otherwise(lo_v + frac * (hi_v - lo_v)).alias(name)


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Mapping[str, float]) -> DataFrame:
    """Exact quantiles with linear interpolation between closest ranks.

    Equal values are counted first, so a common value is one row.  The counts
    are range-partitioned by group and value and written with their partition's
    number; the partitions' totals then tell in which of them each rank lies,
    and only those are ranked.  No task holds a whole group, whatever its size.
    Null values are ignored; a null group key is a group of its own.
    """
    if not group_cols:
        raise ValueError("exact_quantiles needs at least one group column")
    vals = df.select(F.struct(*group_cols).alias("_gk"), F.col(value_col).alias("_v")).filter(F.col("_v").isNotNull())
    shared_dir(df.sparkSession)
    dealt = vals.groupBy("_gk", "_v").agg(F.count(F.lit(1)).alias("_c")).repartitionByRange("_gk", "_v").withColumn(
        "_p", F.spark_partition_id()).checkpoint()
    totals = dealt.groupBy("_gk", "_p").agg(F.sum("_c").alias("_t"))
    so_far = F.sum("_t").over(Window.partitionBy("_gk").orderBy("_p"))
    placed = totals.select("_gk", "_p", (so_far - F.col("_t")).alias("_before"), so_far.alias("_to"),
                           F.sum("_t").over(Window.partitionBy("_gk")).alias("_n"))

    def ranks(p: float) -> tuple[Column, Column]:
        position = F.lit(float(p)) * (F.col("_n") - 1)
        return F.floor(position), F.ceil(position)

    wanted = F.lit(False)
    for p in probs.values():
        for rank in ranks(p):
            wanted = wanted | ((F.col("_before") <= rank) & (rank < F.col("_to")))
    ordered = Window.partitionBy("_gk", "_p").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = dealt.join(placed.filter(wanted), ["_gk", "_p"]).withColumn("_end", F.col("_before") + F.sum("_c").over(ordered))
    start = F.col("_end") - F.col("_c")
    aggs: list[Column] = [F.max("_n").alias("_n")]
    for name, p in probs.items():
        for end, rank in zip(("lo", "hi"), ranks(p)):
            aggs.append(F.max(F.when((start <= rank) & (rank < F.col("_end")), F.col("_v"))).alias(f"_{name}_{end}"))
    found = ranked.groupBy("_gk").agg(*aggs)
    return found.select(
        *[F.col("_gk")[c].alias(c) for c in group_cols],
        *[_interpolate(name, p, F.col(f"_{name}_lo").cast("double"), F.col(f"_{name}_hi").cast("double"), F.col("_n"))
          for name, p in probs.items()])


def equal_width_histogram(df: DataFrame, group_cols: Sequence[str], value_col: str,
                          bins: int) -> DataFrame:
    """Counts in ``bins`` equal-width bins over each group's own [min, max].

    Bins are half open except the last, which includes the maximum; a group
    whose values are all equal uses [v - 0.5, v + 0.5].  Bin edges are
    ``lo + i * width`` and a value is moved to its neighbour when rounding
    put it on the wrong side of an edge.  Empty bins are returned with a
    zero count.  Columns: group columns, bin (1..n), lo, hi, count.
    """
    g = list(group_cols)
    vals = df.filter(F.col(value_col).isNotNull() & ~F.isnan(value_col))
    bounds = vals.groupBy(*g).agg(F.min(value_col).alias("_mn"), F.max(value_col).alias("_mx"))
    bounds = bounds.select(
        *g,
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins))
    n = F.lit(bins)

    def edge(i: Column) -> Column:
        return F.when(i >= n, F.col("_hi")).otherwise(F.col("_lo") + i * F.col("_w"))

    if not g:
        raise ValueError("equal_width_histogram needs at least one group column")
    joined = vals.select(*g, value_col).join(broadcast_if_small(bounds), on=g, how="inner")
    v = F.col(value_col)
    idx0 = F.least(F.greatest(F.floor((v - F.col("_lo")) / F.col("_w")).cast("int"), F.lit(0)), n - 1)
    binned = joined.withColumn("_i", idx0)
    binned = binned.withColumn("_i", F.when(v < edge(F.col("_i")), F.col("_i") - 1).otherwise(F.col("_i")))
    binned = binned.withColumn(
        "_i", F.when((v >= edge(F.col("_i") + 1)) & (F.col("_i") != n - 1), F.col("_i") + 1).otherwise(F.col("_i")))
    counts = binned.groupBy(*g, (F.col("_i") + 1).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(*g, "_lo", "_hi", "_w", F.explode(F.sequence(F.lit(1), n)).alias("bin"))
    out = grid.join(counts, on=[*g, "bin"], how="left")
    return out.select(
        *g, F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lo"),
        F.when(F.col("bin") == n, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * F.col("_w")).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )
