"""Training, scoring, storing and explaining the forecasters with Spark MLlib."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.functions.stats import round_decimal


@dataclass(frozen=True)
class Preset:
    """One forecaster: its report name, target, and boosting settings."""
    name: str
    target: str
    trees: int
    depth: int
    learning_rate: float
    unit: str = ""


#: The three forecasters and their boosting settings.
ENERGY_MODEL = Preset("Energy Forecast", "total_energy_kwh", trees=300, depth=8, learning_rate=0.05, unit="kWh")
CANTEEN_MODEL = Preset("Canteen Congestion", "avg", trees=200, depth=6, learning_rate=0.08)
LIBRARY_MODEL = Preset("Library Congestion", "avg", trees=200, depth=6, learning_rate=0.08)


def feature_columns(features: DataFrame, target: str) -> list[str]:
    """Every column but the target (and split bookkeeping) is a feature."""
    return [c for c in features.columns if c not in (target, "is_test", "_split")]


#: Training rows per partition; boosting runs one distributed pass per tree
#: level, so small inputs train fastest in few partitions.
ROWS_PER_PARTITION = 250_000


def sized(features: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Repartition training rows to one partition per ``rows_per_partition`` rows (at least one)."""
    n = features.count()
    return features.repartition(max(1, -(-n // rows_per_partition)))


def train(features: DataFrame, preset: Preset, seed: int = 42) -> PipelineModel:
    """Fit assembler + gradient-boosted regression trees on the training rows."""
    features = sized(features)
    cols = feature_columns(features, preset.target)
    assembler = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol=preset.target, predictionCol="predicted",
                       maxIter=preset.trees, maxDepth=preset.depth, stepSize=preset.learning_rate, seed=seed,
                       maxBins=32, cacheNodeIds=False, checkpointInterval=25)
    return Pipeline(stages=[assembler, gbt]).fit(features)


def score(model: PipelineModel, rows: DataFrame, target: str, carry: Sequence[str]) -> DataFrame:
    """Rows' carried columns with actual, predicted and error = predicted - actual."""
    scored = model.transform(rows)
    return scored.select(*carry, F.col(target).cast("double").alias("actual"),
                         F.col("predicted").cast("double").alias("predicted"),
                         (F.col("predicted") - F.col(target)).cast("double").alias("error"))


def feature_importance(model: PipelineModel, names: Sequence[str], model_name: str, top: int = 15,
                       spark: SparkSession | None = None) -> DataFrame:
    """The ``top`` most important features (importances sum to 1), rank 1 first, ties by name."""
    importances = model.stages[-1].featureImportances.toArray()
    rows = sorted(((names[i] if i < len(names) else f"f{i}", float(v)) for i, v in enumerate(importances)),
                  key=lambda x: (-x[1], x[0]))[:top]
    spark = spark or SparkSession.getActiveSession()
    return spark.createDataFrame([(model_name, k + 1, f, v) for k, (f, v) in enumerate(rows)],
                                 "model string, rank int, feature string, importance double")


# --- model store ------------------------------------------------------------------------------

def new_version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def save_version(model: PipelineModel, dictionary: DataFrame, predictions: DataFrame, store: str, name: str,
                 fingerprint: str) -> str:
    """Save model, label dictionary and test predictions as a new version; returns its folder.

    ``fingerprint`` identifies the input the model was trained on; it is
    written last, so a version without it is incomplete and never reused.
    """
    folder = os.path.join(store, name, new_version())
    model.write().save(os.path.join(folder, "model"))
    dictionary.write.mode("errorifexists").parquet(os.path.join(folder, "dictionary"))
    predictions.write.mode("errorifexists").parquet(os.path.join(folder, "test_predictions"))
    predictions.sparkSession.createDataFrame([(fingerprint,)], "fingerprint string").coalesce(1).write.mode(
        "errorifexists").json(os.path.join(folder, "fingerprint"))
    return folder


def load_version(spark: SparkSession, folder: str) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Load a saved version: model, label dictionary and test predictions."""
    return (PipelineModel.load(os.path.join(folder, "model")), spark.read.parquet(os.path.join(folder, "dictionary")),
            spark.read.parquet(os.path.join(folder, "test_predictions")))


def latest_version(spark: SparkSession, store: str, name: str, fingerprint: str) -> str | None:
    """Newest complete version of ``name`` trained on input with ``fingerprint``, if any."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(store, name))
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return None
    versions = sorted((st.getPath().toString() for st in fs.listStatus(jpath) if st.isDirectory()), reverse=True)
    for folder in versions:
        marker = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "fingerprint"))
        if fs.exists(marker) and spark.read.json(marker.toString()).first()["fingerprint"] == fingerprint:
            return folder
    return None


def input_fingerprint(spark: SparkSession, paths: Sequence[str], settings: str = "") -> str:
    """Digest of input files (path, size and modification time) and training settings."""
    parts = []
    for p in paths:
        jpath = spark._jvm.org.apache.hadoop.fs.Path(p)
        fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
        for st in fs.listStatus(jpath):
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha256("|".join([settings, *sorted(parts)]).encode()).hexdigest()


def write_predictions_csv(predictions: DataFrame, path: str) -> None:
    """Write test predictions as CSV with a header."""
    predictions.write.mode("errorifexists").option("header", True).csv(path)


def insights_rows(predictions: DataFrame, preset: Preset) -> DataFrame:
    """Five report rows for one model: R squared, MAE, mean actual, mean predicted, test size."""
    err = F.col("predicted") - F.col("actual")
    agg = predictions.agg(
        F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"),
        (F.count(F.lit(1)) * F.var_pop("actual")).alias("sst"), F.avg(F.abs(err)).alias("mae"),
        F.avg("actual").alias("mean_actual"), F.avg("predicted").alias("mean_predicted"))
    unit = f" ({preset.unit})" if preset.unit else ""
    mae_label = f"MAE ({preset.unit})" if preset.unit else "MAE (occupancy)"
    r2 = F.when(F.col("sst") != 0, 1 - F.col("sse") / F.col("sst"))
    entries = F.array(
        F.struct(F.lit("R² Score").alias("metric"), round_decimal(r2, 4).alias("value")),
        F.struct(F.lit(mae_label).alias("metric"), round_decimal("mae", 4).alias("value")),
        F.struct(F.lit(f"Mean Actual{unit}").alias("metric"), round_decimal("mean_actual", 4).alias("value")),
        F.struct(F.lit(f"Mean Predicted{unit}").alias("metric"), round_decimal("mean_predicted", 4).alias("value")),
        F.struct(F.lit("Test Set Size").alias("metric"), F.col("n").cast("double").alias("value")))
    return agg.select(F.lit(preset.name).alias("model"), F.explode(entries).alias("e")).select(
        "model", "e.metric", "e.value")
