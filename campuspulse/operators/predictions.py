"""Model predictions served per room."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuspulse.operators.readings import first_rows

PREDICTION_COLUMNS = ("prediction_id", "ts", "room_id", "prediction_type", "predicted_value", "confidence",
                      "model_version", "valid_until", "created_at")

#: The prediction types rooms are served.
SERVED_TYPES = ("energy", "occupancy")

MAX_LIMIT = 200


def _valid(preds: DataFrame, as_of: dt.datetime) -> DataFrame:
    return preds.filter(F.col("valid_until") >= F.lit(as_of).cast("timestamp"))


def room_predictions(preds: DataFrame, as_of: dt.datetime, room_id: str | None = None) -> DataFrame:
    """A room's still-valid predictions of any type, newest first."""
    valid = _valid(preds, as_of)
    if room_id is not None:
        valid = valid.filter(F.col("room_id") == room_id)
    return valid.select(*PREDICTION_COLUMNS).orderBy(F.col("ts").desc(), "prediction_id")


def latest_prediction(preds: DataFrame, as_of: dt.datetime, room_id: str | None = None) -> DataFrame:
    """Each room's newest unexpired energy and occupancy prediction (expiry applied first)."""
    valid = _valid(preds, as_of).filter(F.col("prediction_type").isin(*SERVED_TYPES))
    if room_id is not None:
        valid = valid.filter(F.col("room_id") == room_id)
    order = [F.col("ts").desc_nulls_last(), F.col("created_at").desc_nulls_last(), F.col("prediction_id").asc()]
    return first_rows(valid, ["room_id", "prediction_type"], order).select(
        "room_id", "prediction_type", "prediction_id", "ts", "predicted_value", "confidence",
        "model_version", "valid_until")


def list_predictions(preds: DataFrame, as_of: dt.datetime, prediction_type: str | None = None,
                     limit: int = 50) -> DataFrame:
    """Newest unexpired predictions, optionally of one type (exact), ranked."""
    n = max(0, min(int(limit), MAX_LIMIT))
    valid = _valid(preds, as_of)
    if prediction_type is not None:
        valid = valid.filter(F.col("prediction_type") == prediction_type)
    order = [F.col("ts").desc_nulls_last(), F.col("prediction_id").asc()]
    top = valid.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "prediction_id", "ts", "room_id", "prediction_type", "predicted_value", "confidence",
                      "model_version", "valid_until")


def prediction_accuracy(preds: DataFrame, readings: DataFrame) -> DataFrame:
    """Each served prediction against the stored readings it predicted.

    A prediction of type ``energy`` or ``occupancy`` covers the UTC hours
    from its time to its expiry (both truncated to the hour).  Stored
    readings of the same room and sensor type are first rolled up per hour,
    then joined on (room, type, day), never all readings of a room, and kept
    if the hour is covered.  ``actual`` is the mean window mean over those
    hours, null when there is none; a prediction that expires before its own
    time covers no hour.

    Spark takes the table of days for no larger than the predictions' files and
    would copy it to every executor, so the joins ask for a shuffle.
    """
    served = preds.filter(F.col("prediction_type").isin(*SERVED_TYPES)).select(
        "prediction_id", "room_id", "prediction_type", "predicted_value", "model_version", "ts", "valid_until")
    first, last = F.date_trunc("hour", "ts"), F.date_trunc("hour", "valid_until")
    days = served.filter(first <= last).select(
        "prediction_id", "room_id", F.col("prediction_type").alias("sensor_type"), first.alias("_first"), last.alias("_last"),
        F.explode(F.sequence(F.to_date(first), F.to_date(last))).alias("_day"))
    hourly = readings.filter(F.col("sensor_type").isin(*SERVED_TYPES) & F.col("avg_value").isNotNull()).groupBy(
        "room_id", "sensor_type", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.sum("avg_value").alias("_sum"), F.count(F.lit(1)).alias("_n")).withColumn("_day", F.to_date("hour"))
    covered = days.hint("merge").join(hourly, on=["room_id", "sensor_type", "_day"], how="inner").filter(
        F.col("hour").between(F.col("_first"), F.col("_last"))).groupBy("prediction_id").agg(
        F.sum("_sum").alias("_sum"), F.sum("_n").alias("readings"))
    joined = served.join(covered.hint("merge"), on="prediction_id", how="left")
    actual = F.col("_sum") / F.col("readings")
    return joined.select(
        "prediction_id", "room_id", "prediction_type", "model_version", "predicted_value",
        actual.alias("actual"), F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
        F.abs(F.col("predicted_value") - actual).alias("abs_error"))


def prediction_accuracy_by_model(accuracy: DataFrame, preds: DataFrame) -> DataFrame:
    """Per model version, type and UTC day of prediction: predictions, how many had readings to
    compare with, and the mean absolute error over those.  Both tables grow with the predictions, so their join is shuffled."""
    days = preds.select("prediction_id", F.to_date("ts").alias("day"))
    joined = accuracy.join(days.hint("merge"), on="prediction_id", how="inner")
    return joined.groupBy("model_version", "prediction_type", "day").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(F.col("readings") > 0).alias("covered"),
        F.avg("abs_error").alias("mae"))
