"""Model features from the exported energy and half-hour occupancy data.

Categorical columns become integer codes from a saved dictionary (values
sorted by byte order, ``unknown`` for null, -1 for values the dictionary
has not seen); codes stay plain integers so trees split on their order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuspulse.functions.cleaning import MISSING_TOKENS, null_tokens
from campuspulse.functions.joins import broadcast_if_small
from campuspulse.schemas import ENERGY_INPUT_SCHEMA, SPACE_INPUT_SCHEMA

ENERGY_CATEGORICALS = ("building_id", "building_type", "activity_type")
SPACE_CATEGORICALS = ("building_id", "room_id", "room_type", "activity_type", "sensor_type")
ENERGY_TARGET = "total_energy_kwh"
SPACE_TARGET = "avg"
#: Space columns summarising the same half hour as the label; they leak it.
SPACE_LEAKS = ("min", "max", "stddev", "sum_avg", "count")

TEMPORAL_COLUMNS = ("hour", "day_of_week", "month", "day_of_year", "year", "is_night", "is_morning_peak",
                    "is_afternoon_peak")


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_energy_input(raw: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """The energy export in its declared schema with missing-value tokens as null."""
    return null_tokens(_conform(raw, ENERGY_INPUT_SCHEMA), tokens)


def load_space_input(raw: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """The canteen and library exports in their declared schema with missing-value tokens as null."""
    return null_tokens(_conform(raw, SPACE_INPUT_SCHEMA), tokens, skip=("dataset",))


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def temporal_columns(ts: str = "timestamp") -> list[Column]:
    """Calendar features of a UTC timestamp (Monday = 0; peak windows inclusive)."""
    hour = F.hour(ts)
    return [
        hour.alias("hour"),
        F.weekday(ts).alias("day_of_week"),
        F.month(ts).alias("month"),
        F.dayofyear(ts).alias("day_of_year"),
        F.year(ts).alias("year"),
        _flag((hour >= 22) | (hour <= 5)).alias("is_night"),
        _flag(hour.between(8, 12)).alias("is_morning_peak"),
        _flag(hour.between(13, 17)).alias("is_afternoon_peak"),
    ]


def temporal_features(df: DataFrame) -> DataFrame:
    """Timestamp and building with the calendar features of each row."""
    return df.select("timestamp", "building_id", *temporal_columns())


def label_dictionary(df: DataFrame, dataset: str, columns: Sequence[str]) -> DataFrame:
    """Codes 0, 1, ... for each column's distinct values in byte order; null counts as ``unknown``."""
    present = [c for c in columns if c in df.columns]
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.coalesce(F.col(c), F.lit("unknown")).alias("value"))
                                for c in present]))
    values = df.select(pairs.alias("p")).select("p.column_name", "p.value").distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return values.select(F.lit(dataset).alias("dataset"), "column_name", "value",
                         (F.row_number().over(w) - 1).cast("int").alias("code"))


def encode(df: DataFrame, dictionary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each categorical column by its code; unseen values get -1."""
    out = df
    for c in columns:
        if c not in df.columns:
            continue
        codes = broadcast_if_small(dictionary.filter(F.col("column_name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}")))
        out = out.withColumn(f"_v_{c}", F.coalesce(F.col(c), F.lit("unknown"))).join(codes, on=f"_v_{c}", how="left")
        out = out.withColumn(c, F.coalesce(F.col(f"_code_{c}"), F.lit(-1)).cast("int")).drop(f"_v_{c}", f"_code_{c}")
    return out


def split_hash(seed: int, ts: str, key: str) -> Column:
    """``h / 2^32`` for the split key ``<seed>|<ts as yyyy-MM-dd HH:mm:ss>|<key or empty>``.

    ``h`` is the first 8 hex digits of the key's MD5; the result depends on
    the row only, never on partitioning.
    """
    text = F.concat_ws("|", F.lit(str(seed)), F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
                       F.coalesce(F.col(key), F.lit("")))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return h.cast("double") / F.lit(float(2 ** 32))


def energy_features(energy: DataFrame, dictionary: DataFrame, seed: int = 42,
                    keep_split_hash: bool = False) -> DataFrame:
    """Model-ready energy rows (optionally with ``_split`` for the train/test split)."""
    base = energy.select("*", *temporal_columns(),
                         _flag(F.col("active_events").isNotNull()).alias("has_active_event"))
    if keep_split_hash:
        base = base.withColumn("_split", split_hash(seed, "timestamp", "building_id"))
    enc = encode(base, dictionary, ENERGY_CATEGORICALS)
    cols = ["building_id", "building_type", "activity_type", "is_weekend", "avg_temperature", "occupancy_total",
            ENERGY_TARGET, *TEMPORAL_COLUMNS, "has_active_event"] + (["_split"] if keep_split_hash else [])
    out = enc.select(*cols)
    return out.fillna(0, subset=[c for c in cols if c != "_split"])


def congestion_features(space: DataFrame, dictionary: DataFrame, dataset: str, seed: int = 42,
                        keep_split_hash: bool = False, keep_raw: Sequence[str] = ()) -> DataFrame:
    """Model-ready half-hour rows of one space data set (leaking summaries dropped).

    ``keep_raw`` names input columns to carry unencoded as ``raw_<name>``
    (to address predictions to rooms and times).
    """
    rows = space.filter(F.col("dataset") == dataset)
    rows = rows.select("*", *[F.col(c).alias(f"raw_{c}") for c in keep_raw])
    base = rows.select("*", *temporal_columns(), (F.minute("timestamp") / 30).cast("int").alias("half_hour"),
                       _flag(F.col("active_events").isNotNull()).alias("has_active_event"))
    if keep_split_hash:
        base = base.withColumn("_split", split_hash(seed, "timestamp", "room_id"))
    enc = encode(base, dictionary, SPACE_CATEGORICALS)
    cols = [*SPACE_CATEGORICALS, "is_weekend", SPACE_TARGET, *TEMPORAL_COLUMNS, "half_hour",
            "has_active_event"] + (["_split"] if keep_split_hash else [])
    out = enc.select(*cols, *[f"raw_{c}" for c in keep_raw])
    return out.fillna(0, subset=[c for c in cols if c != "_split"])


def coming_half_hours(space: DataFrame, hours: int = 24) -> DataFrame:
    """Input rows for the half hours that follow each data set's newest one, for all its rooms.

    A room keeps the properties of its newest row.  Its activity is the newest
    one seen at that time of day, or else the newest of all.  Holidays, events
    and everything measured are null.
    """
    def half_hour(ts: str) -> Column:
        return (2 * F.hour(ts) + F.minute(ts) / 30).cast("int")

    kept = ("building_id", "room_type", "sensor_type")
    last = F.max(F.struct("timestamp", "activity_type", *kept)).alias("last")
    by_time = space.filter(F.col("room_id").isNotNull() & F.col("timestamp").isNotNull()).groupBy(
        "dataset", "room_id", half_hour("timestamp").alias("half_hour")).agg(last)
    rooms = by_time.groupBy("dataset", "room_id").agg(
        F.max("last").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("half_hour", "last.activity_type"))).alias("activities"))
    newest = space.groupBy("dataset").agg(F.max("timestamp").alias("newest"))  # one row per data set
    step = F.expr("INTERVAL 30 MINUTES")
    coming = rooms.join(F.broadcast(newest), "dataset").select("*", F.explode(F.sequence(
        F.col("newest") + step, F.col("newest") + F.make_dt_interval(hours=F.lit(hours)), step)).alias("timestamp"))
    known = {"dataset": F.col("dataset"), "timestamp": F.col("timestamp"), "room_id": F.col("room_id"),
             "activity_type": F.coalesce(F.col("activities")[half_hour("timestamp")], F.col("last.activity_type")),
             "is_weekend": _flag(F.weekday("timestamp") >= 5), **{c: F.col(f"last.{c}") for c in kept}}
    return coming.select(*(known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SPACE_INPUT_SCHEMA.fields))


def with_test_flag(features: DataFrame, test_size: float = 0.2) -> DataFrame:
    """Replace ``_split`` with ``is_test`` (hash below ``test_size``)."""
    return features.withColumn("is_test", F.col("_split") < F.lit(float(test_size))).drop("_split")


def regression_metrics(predictions: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """n, R squared, MAE and RMSE of a prediction frame in one aggregation."""
    err = F.col(predicted) - F.col(actual)
    agg = predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("_sse"),
        (F.count(F.lit(1)) * F.var_pop(actual)).alias("_sst"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"))
    return agg.select("n", F.when(F.col("_sst") != 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"), "mae", "rmse")
