"""Model-input loading, features, split, training and reporting jobs.

``*_SQL`` constants are DuckDB oracles over the stored exports.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campuspulse.functions.cleaning import MISSING_TOKENS
from campuspulse.functions.ids import ts_key, uuid_from_key
from campuspulse.modeling import training
from campuspulse.operators import features as ops
from campuspulse.schemas import ENERGY_INPUT_SCHEMA, SPACE_INPUT_SCHEMA
from campuspulse.session import run_dir, shared_dir
from campuspulse.sources.tables import ensure_utc, table_path

T = TypeVar("T")

SEED = 42
TEST_SIZE = 0.2
SPACE_DATASETS = ("canteen", "library")

# --- oracle SQL -------------------------------------------------------------------------------

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _clean(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS_SQL}) THEN NULL ELSE {col} END AS {col}"


ENERGY_INPUT_CTE = f"""
energy AS (
  SELECT timestamp, {_clean('building_id')}, {_clean('building_type')}, {_clean('activity_type')},
         {_clean('holiday_name')}, {_clean('active_events')}, is_weekend, avg_temperature, occupancy_total,
         total_energy_kwh
  FROM energy_usage
)"""

SPACE_INPUT_CTE = f"""
space AS (
  SELECT dataset, timestamp, {_clean('building_id')}, {_clean('room_id')}, {_clean('room_type')},
         {_clean('activity_type')}, {_clean('sensor_type')}, {_clean('holiday_name')}, {_clean('active_events')},
         is_weekend, min, max, stddev, sum_avg, count, avg
  FROM space_usage
)"""

LOAD_ENERGY_INPUT_SQL = "WITH " + ENERGY_INPUT_CTE + " SELECT * FROM energy"
LOAD_SPACE_INPUT_SQL = "WITH " + SPACE_INPUT_CTE + " SELECT * FROM space"

_TEMPORAL_SQL = """hour(timestamp) AS hour, (isodow(timestamp) - 1) AS day_of_week, month(timestamp) AS month,
       dayofyear(timestamp) AS day_of_year, year(timestamp) AS year,
       CASE WHEN hour(timestamp) >= 22 OR hour(timestamp) <= 5 THEN 1 ELSE 0 END AS is_night,
       CASE WHEN hour(timestamp) BETWEEN 8 AND 12 THEN 1 ELSE 0 END AS is_morning_peak,
       CASE WHEN hour(timestamp) BETWEEN 13 AND 17 THEN 1 ELSE 0 END AS is_afternoon_peak"""

TEMPORAL_FEATURES_SQL = f"SELECT timestamp, building_id, {_TEMPORAL_SQL} FROM energy_usage"


def _codes_cte(source: str, dataset: str, columns) -> str:
    parts = "\n    UNION ALL ".join(
        f"SELECT DISTINCT '{c}' AS column_name, coalesce({c}, 'unknown') AS value FROM {source}" for c in columns)
    return f"""codes_{dataset} AS (
  SELECT '{dataset}' AS dataset, column_name, value,
         (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INTEGER AS code
  FROM ({parts})
)"""


LABEL_ENCODE_SQL = ("WITH " + ENERGY_INPUT_CTE + ", " + SPACE_INPUT_CTE + ", "
                    + "canteen AS (SELECT * FROM space WHERE dataset = 'canteen'), "
                    + "library AS (SELECT * FROM space WHERE dataset = 'library'), "
                    + _codes_cte("energy", "energy", ops.ENERGY_CATEGORICALS) + ", "
                    + _codes_cte("canteen", "canteen", ops.SPACE_CATEGORICALS) + ", "
                    + _codes_cte("library", "library", ops.SPACE_CATEGORICALS)
                    + " SELECT * FROM codes_energy UNION ALL SELECT * FROM codes_canteen"
                    " UNION ALL SELECT * FROM codes_library")


def _code(dataset: str, col: str, alias: str) -> str:
    return (f"coalesce((SELECT code FROM codes_{dataset} k WHERE k.column_name = '{col}' "
            f"AND k.value = coalesce({alias}.{col}, 'unknown')), -1) AS {col}")


_ENERGY_FEATURES_SELECT = (
    ", ".join(_code("energy", c, "e") for c in ops.ENERGY_CATEGORICALS)
    + f""", coalesce(e.is_weekend, 0) AS is_weekend, coalesce(e.avg_temperature, 0) AS avg_temperature,
       coalesce(e.occupancy_total, 0) AS occupancy_total, coalesce(e.total_energy_kwh, 0) AS total_energy_kwh,
       {_TEMPORAL_SQL}, CASE WHEN e.active_events IS NOT NULL THEN 1 ELSE 0 END AS has_active_event""")

ENERGY_FEATURES_SQL = ("WITH " + ENERGY_INPUT_CTE + ", " + _codes_cte("energy", "energy", ops.ENERGY_CATEGORICALS)
                       + f" SELECT {_ENERGY_FEATURES_SELECT} FROM energy e")

CONGESTION_FEATURES_SQL = ("WITH " + SPACE_INPUT_CTE + ", canteen AS (SELECT * FROM space WHERE dataset = 'canteen'), "
                           + _codes_cte("canteen", "canteen", ops.SPACE_CATEGORICALS) + " SELECT "
                           + ", ".join(_code("canteen", c, "s") for c in ops.SPACE_CATEGORICALS)
                           + f""", coalesce(s.is_weekend, 0) AS is_weekend, coalesce(s.avg, 0) AS avg, {_TEMPORAL_SQL},
       (minute(s.timestamp) // 30)::INTEGER AS half_hour,
       CASE WHEN s.active_events IS NOT NULL THEN 1 ELSE 0 END AS has_active_event
FROM canteen s""")

_SPLIT_SQL = ("(('0x' || substr(md5('42|' || strftime(e.timestamp, '%Y-%m-%d %H:%M:%S') || '|' || "
              "coalesce(e.building_id, '')), 1, 8))::UBIGINT / 4294967296.0 < 0.2)")

_SPLIT_CTE = ("WITH " + ENERGY_INPUT_CTE + ", " + _codes_cte("energy", "energy", ops.ENERGY_CATEGORICALS)
              + f", feats AS (SELECT {_ENERGY_FEATURES_SELECT}, {_SPLIT_SQL} AS is_test FROM energy e)")

TRAIN_TEST_SPLIT_SQL = _SPLIT_CTE + """
SELECT building_id, hour, day_of_year, year, total_energy_kwh, is_test FROM feats
"""

REGRESSION_METRICS_SQL = _SPLIT_CTE + """,
scored AS (
  SELECT total_energy_kwh AS actual,
         (SELECT avg(total_energy_kwh) FROM feats WHERE NOT is_test) AS predicted
  FROM feats WHERE is_test
)
SELECT count(*) AS n,
       CASE WHEN sum((actual - (SELECT avg(actual) FROM scored)) ^ 2) <> 0
            THEN 1 - sum((predicted - actual) ^ 2) / sum((actual - (SELECT avg(actual) FROM scored)) ^ 2) END AS r2,
       avg(abs(predicted - actual)) AS mae, sqrt(avg((predicted - actual) ^ 2)) AS rmse
FROM scored
"""

# --- loading and features -----------------------------------------------------------------------


def read_energy(spark: SparkSession, base: str) -> DataFrame:
    """The energy export read with its declared schema, tokens cleaned."""
    ensure_utc(spark)
    raw = spark.read.schema(ENERGY_INPUT_SCHEMA).parquet(table_path(base, "energy_usage"))
    return ops.load_energy_input(raw)


def read_space(spark: SparkSession, base: str) -> DataFrame:
    """The canteen and library exports read with their declared schema, tokens cleaned."""
    ensure_utc(spark)
    raw = spark.read.schema(SPACE_INPUT_SCHEMA).parquet(table_path(base, "space_usage"))
    return ops.load_space_input(raw)


def read_energy_csv(spark: SparkSession, path: str) -> DataFrame:
    """The energy export as CSV with a header, read with the declared schema."""
    raw = spark.read.schema(ENERGY_INPUT_SCHEMA).option("header", True).option(
        "timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(path)
    return ops.load_energy_input(raw)


def read_space_csv(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """One space export (canteen or library) as CSV with a header, read with the declared schema."""
    fields = [f for f in SPACE_INPUT_SCHEMA.fields if f.name != "dataset"]
    raw = spark.read.schema(StructType(fields)).option("header", True).csv(path)
    return ops.load_space_input(raw.withColumn("dataset", F.lit(dataset)))


def load_energy_input(spark: SparkSession, base: str) -> DataFrame:
    return read_energy(spark, base)


def load_space_input(spark: SparkSession, base: str) -> DataFrame:
    return read_space(spark, base)


def temporal_features(spark: SparkSession, base: str) -> DataFrame:
    """Calendar features of each energy row."""
    return ops.temporal_features(read_energy(spark, base))


def dictionaries(spark: SparkSession, base: str) -> DataFrame:
    """Label dictionaries of the three model data sets."""
    energy = ops.label_dictionary(read_energy(spark, base), "energy", ops.ENERGY_CATEGORICALS)
    space = read_space(spark, base)
    out = energy
    for ds in SPACE_DATASETS:
        out = out.unionByName(ops.label_dictionary(space.filter(F.col("dataset") == ds), ds,
                                                   ops.SPACE_CATEGORICALS))
    return out


def label_encode(spark: SparkSession, base: str) -> DataFrame:
    return dictionaries(spark, base)


def _stored_dictionary(spark: SparkSession, dictionary: DataFrame) -> DataFrame:
    """The dictionary, written once: each encoded column then looks its codes up in a small table, not in the input."""
    written = run_dir(spark, "label_dictionary")
    dictionary.write.parquet(written)
    return spark.read.schema(dictionary.schema).parquet(written)


def energy_feature_frame(spark: SparkSession, base: str, keep_split_hash: bool = False) -> tuple[DataFrame, DataFrame]:
    energy = read_energy(spark, base)
    dictionary = _stored_dictionary(spark, ops.label_dictionary(energy, "energy", ops.ENERGY_CATEGORICALS))
    return ops.energy_features(energy, dictionary, SEED, keep_split_hash), dictionary


def congestion_feature_frame(spark: SparkSession, base: str, dataset: str,
                             keep_split_hash: bool = False) -> tuple[DataFrame, DataFrame]:
    space = read_space(spark, base)
    dictionary = _stored_dictionary(
        spark, ops.label_dictionary(space.filter(F.col("dataset") == dataset), dataset, ops.SPACE_CATEGORICALS))
    return ops.congestion_features(space, dictionary, dataset, SEED, keep_split_hash), dictionary


def write_energy_features(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Write the energy feature table as Parquet at ``target`` and return it."""
    feats, _ = energy_feature_frame(spark, base)
    feats.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def energy_features(spark: SparkSession, base: str) -> DataFrame:
    return write_energy_features(spark, base, run_dir(spark, "energy_features"))


def write_congestion_features(spark: SparkSession, base: str, dataset: str, target: str) -> DataFrame:
    """Write one space data set's feature table as Parquet at ``target`` and return it."""
    feats, _ = congestion_feature_frame(spark, base, dataset)
    feats.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def congestion_features(spark: SparkSession, base: str, dataset: str = "canteen") -> DataFrame:
    return write_congestion_features(spark, base, dataset, run_dir(spark, f"{dataset}_features"))


def train_test_split(spark: SparkSession, base: str, test_size: float = TEST_SIZE) -> DataFrame:
    """Energy feature rows with their repeatable test flag."""
    feats, _ = energy_feature_frame(spark, base, keep_split_hash=True)
    return ops.with_test_flag(feats, test_size).select(
        "building_id", "hour", "day_of_year", "year", "total_energy_kwh", "is_test")


def regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Metrics of the train-mean predictor on the energy test rows (a baseline for the forecasters)."""
    feats, _ = energy_feature_frame(spark, base, keep_split_hash=True)
    flagged = ops.with_test_flag(feats, TEST_SIZE)
    mean_train = flagged.filter(~F.col("is_test")).agg(F.avg("total_energy_kwh")).first()[0]
    test = flagged.filter("is_test").select(F.col("total_energy_kwh").alias("actual"),
                                            F.lit(mean_train).cast("double").alias("predicted"))
    return ops.regression_metrics(test)


# --- training ------------------------------------------------------------------------------------

def model_store(spark: SparkSession) -> str:
    """Folder of saved model versions under the shared folder."""
    return os.path.join(shared_dir(spark), "models")


def _fingerprint(spark: SparkSession, base: str, table: str, preset: training.Preset) -> str:
    """Identifies what a model was trained on and how: input files, boosting settings, split and seed."""
    return training.input_fingerprint(spark, [table_path(base, table)], f"{preset}, test {TEST_SIZE}, seed {SEED}")


def _fit_and_score(spark: SparkSession, feats: DataFrame, dictionary: DataFrame, preset: training.Preset,
                   carry: list[str], output: str | None, fingerprint: str):
    """Split, train on the training rows, score the test rows; save the version and the CSV when
    ``output`` is given.  Returns (model, predictions, feature names, version folder)."""
    flagged = ops.with_test_flag(feats, TEST_SIZE).persist(StorageLevel.MEMORY_AND_DISK)
    train_rows = flagged.filter(~F.col("is_test")).drop("is_test")
    test_rows = flagged.filter("is_test").drop("is_test")
    model = training.train(train_rows, preset, SEED)
    predictions = training.score(model, test_rows, preset.target, carry)
    names = training.feature_columns(train_rows, preset.target)
    folder = None
    if output is not None:
        folder = training.save_version(model, dictionary, predictions, model_store(spark), _slug(preset),
                                       fingerprint)
        training.write_predictions_csv(predictions, output)
    flagged.unpersist()
    return model, predictions, names, folder


def _slug(preset: training.Preset) -> str:
    return preset.name.replace(" ", "_").lower()


ENERGY_CARRY = ["building_id", "hour", "day_of_week", "is_weekend", "has_active_event"]
SPACE_CARRY = ["room_id", "hour", "day_of_week", "is_weekend"]


def fit_energy(spark: SparkSession, base: str, output: str | None = None):
    feats, dictionary = energy_feature_frame(spark, base, keep_split_hash=True)
    return _fit_and_score(spark, feats, dictionary, training.ENERGY_MODEL, ENERGY_CARRY, output,
                          _fingerprint(spark, base, "energy_usage", training.ENERGY_MODEL))


def fit_space(spark: SparkSession, base: str, dataset: str, output: str | None = None):
    feats, dictionary = congestion_feature_frame(spark, base, dataset, keep_split_hash=True)
    preset = training.CANTEEN_MODEL if dataset == "canteen" else training.LIBRARY_MODEL
    return _fit_and_score(spark, feats, dictionary, preset, SPACE_CARRY, output,
                          _fingerprint(spark, base, "space_usage", preset))


def train_energy_model(spark: SparkSession, base: str) -> DataFrame:
    """Train, save and score the energy forecaster; returns its test predictions."""
    return fit_energy(spark, base, run_dir(spark, "energy_test_predictions"))[1]


def train_canteen_model(spark: SparkSession, base: str) -> DataFrame:
    """Train, save and score the canteen congestion forecaster."""
    return fit_space(spark, base, "canteen", run_dir(spark, "canteen_test_predictions"))[1]


def train_library_model(spark: SparkSession, base: str) -> DataFrame:
    """Train, save and score the library congestion forecaster."""
    return fit_space(spark, base, "library", run_dir(spark, "library_test_predictions"))[1]


_FITS = (
    (training.ENERGY_MODEL, "energy_usage", lambda spark, base, out: fit_energy(spark, base, out)),
    (training.CANTEEN_MODEL, "space_usage", lambda spark, base, out: fit_space(spark, base, "canteen", out)),
    (training.LIBRARY_MODEL, "space_usage", lambda spark, base, out: fit_space(spark, base, "library", out)),
)


def _in_parallel(spark: SparkSession, tasks: list[Callable[[], T]]) -> list[T]:
    """Results of jobs submitted side by side: boosting is a long chain of small jobs that leaves most cores free."""
    with ThreadPoolExecutor(len(tasks) or 1) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(task)) for task in tasks]]


def _load(spark: SparkSession, preset: training.Preset, folder: str):
    model, _, predictions = training.load_version(spark, folder)
    return preset, model, predictions, os.path.basename(folder.rstrip("/"))


def train_models(spark: SparkSession, base: str, outputs: str, presets: tuple[training.Preset, ...] | None = None):
    """Train the forecasters side by side, save each as a new version and write its predictions under ``outputs``.

    Returns (preset, model, test predictions, version name) per forecaster.
    """
    chosen = [(preset, fit) for preset, _, fit in _FITS if presets is None or preset in presets]
    fits = _in_parallel(spark, [partial(fit, spark, base, os.path.join(outputs, _slug(preset))) for preset, fit in chosen])
    return [_load(spark, preset, folder) for (preset, _), (_, _, _, folder) in zip(chosen, fits)]


def current_models(spark: SparkSession, base: str, outputs: str,
                   presets: tuple[training.Preset, ...] | None = None):
    """For each forecaster, the newest saved version with the same input, settings and seed; missing ones are trained.

    Returns (preset, model, test predictions, version name) per forecaster.
    """
    saved = {preset: training.latest_version(spark, model_store(spark), _slug(preset), _fingerprint(spark, base, table, preset))
             for preset, table, _ in _FITS if presets is None or preset in presets}
    missing = tuple(preset for preset, folder in saved.items() if folder is None)
    trained = {run[0]: run for run in train_models(spark, base, outputs, missing)} if missing else {}
    return [trained.get(preset) or _load(spark, preset, folder) for preset, folder in saved.items()]


def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Top-15 feature importances of the three current forecasters, written for charting."""
    target = run_dir(spark, "feature_importance")
    out = None
    for preset, model, _, _ in current_models(spark, base, os.path.join(target, "predictions")):
        part = training.feature_importance(model, model.stages[0].getInputCols(), preset.name, spark=spark)
        out = part if out is None else out.unionByName(part)
    out.write.mode("errorifexists").option("header", True).csv(os.path.join(target, "importance"))
    return spark.read.schema(out.schema).option("header", True).csv(os.path.join(target, "importance"))


def insights_report(spark: SparkSession, base: str) -> DataFrame:
    """The batch ML job: write feature tables, train and save a new version of each forecaster with its
    test predictions, and report their metrics as CSV."""
    target = run_dir(spark, "insights")
    write_energy_features(spark, base, os.path.join(target, "energy_features"))
    for ds in SPACE_DATASETS:
        write_congestion_features(spark, base, ds, os.path.join(target, f"{ds}_features"))
    report = None
    for preset, _, predictions, _ in train_models(spark, base, os.path.join(target, "predictions")):
        part = training.insights_rows(predictions, preset)
        report = part if report is None else report.unionByName(part)
    report.write.mode("errorifexists").option("header", True).csv(os.path.join(target, "insights_report"))
    return spark.read.schema(report.schema).option("header", True).csv(os.path.join(target, "insights_report"))


def room_forecast(space: DataFrame, dataset: str, model: PipelineModel, version: str, confidence: float,
                  hours: int = 24) -> DataFrame:
    """Occupancy of a data set's rooms in the ``hours`` after its newest row, as rows of the predictions table.

    Each prediction is valid for its half hour and counts as made at the newest row's time.
    """
    space = space.filter(F.col("dataset") == dataset)
    dictionary = ops.label_dictionary(space, dataset, ops.SPACE_CATEGORICALS)
    coming = ops.congestion_features(ops.coming_half_hours(space, hours), dictionary, dataset, keep_raw=("timestamp", "room_id"))
    made_at = space.agg(F.max("timestamp")).first()[0]
    return model.transform(coming).select(
        uuid_from_key(F.col("raw_room_id"), ts_key("raw_timestamp"), F.lit("occupancy"), F.lit(version)).alias("prediction_id"),
        F.col("raw_timestamp").alias("ts"), F.col("raw_room_id").alias("room_id"),
        F.lit("occupancy").alias("prediction_type"), F.col("predicted").alias("predicted_value"),
        F.lit(float(confidence)).alias("confidence"), F.lit(version).alias("model_version"),
        (F.col("raw_timestamp") + F.make_dt_interval(mins=F.lit(30))).alias("valid_until"),
        F.lit(made_at).cast("timestamp").alias("created_at"))


def score_room_predictions(spark: SparkSession, base: str, hours: int = 24) -> DataFrame:
    """Forecast the coming day of every canteen and library room with the current model of its data set.

    The confidence is the model's test R squared clipped to [0, 1].  The energy
    forecaster predicts per building, not per room, and is not served here.
    """
    space, target, out = read_space(spark, base), run_dir(spark, "room_predictions"), None
    for preset, model, predictions, version_name in current_models(
            spark, base, os.path.join(target, "training"), (training.CANTEEN_MODEL, training.LIBRARY_MODEL)):
        r2 = ops.regression_metrics(predictions).first()["r2"]
        rows = room_forecast(space, "canteen" if preset is training.CANTEEN_MODEL else "library", model,
                             f"{_slug(preset)}/{version_name}", min(max(r2 or 0.0, 0.0), 1.0), hours)
        out = rows if out is None else out.unionByName(rows)
    return out
