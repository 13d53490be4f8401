"""Academic calendar: terms, event fill factors, holidays and venues.

Date-interval questions are answered by exploding each (small) interval
table into one row per day and joining on the date, an equi-join that
avoids the nested-loop plan a range condition would get.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.functions.joins import broadcast_if_small

#: Room types with a holiday fill-factor column ``occupancy_<type>``.
HOLIDAY_ROOM_TYPES = ("classroom", "lab", "library", "canteen", "office", "auditorium", "hostel", "outdoor",
                      "other")


def date_range(spark: SparkSession, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """One row per date from ``first_day`` to ``last_day`` inclusive (column ``date``)."""
    days = (last_day - first_day).days + 1
    return spark.range(max(days, 0)).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("date"))


def interval_days(df: DataFrame, start: str, end: str, first_day: dt.date | None = None,
                  last_day: dt.date | None = None) -> DataFrame:
    """Explode closed date intervals into one row per covered day (column ``date``).

    Intervals that end before they start cover no day.  When bounds are
    given, only days inside them are produced.
    """
    lo = F.col(start) if first_day is None else F.greatest(F.col(start), F.lit(first_day))
    hi = F.col(end) if last_day is None else F.least(F.col(end), F.lit(last_day))
    valid = df.filter(F.col(start) <= F.col(end)).withColumn("_lo", lo).withColumn("_hi", hi)
    return valid.filter(F.col("_lo") <= F.col("_hi")).withColumn(
        "date", F.explode(F.sequence("_lo", "_hi"))).drop("_lo", "_hi")


def term_days(terms: DataFrame, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """The term of each covered day: the smallest term id whose range contains it."""
    days = interval_days(terms.select("term_id", "term_name", "term_type", "year", "start_date", "end_date"),
                         "start_date", "end_date", first_day, last_day)
    best = days.groupBy("date").agg(F.min_by(F.struct("term_id", "term_name", "term_type", "year"),
                                             F.col("term_id")).alias("t"))
    return best.select("date", "t.term_id", "t.term_name", "t.term_type", "t.year")


def active_term(terms: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Each date in the range lying in a term, with that term."""
    return term_days(terms, first_day, last_day)


def occupancy_factor_daily(spark: SparkSession, events: DataFrame, first_day: dt.date,
                           last_day: dt.date) -> DataFrame:
    """Expected fill factor of each date: midpoint of the lowest-id covering event's bounds, else 1.0."""
    days = interval_days(events.select("event_id", "start_date", "end_date", "occupancy_factor_min",
                                       "occupancy_factor_max"), "start_date", "end_date", first_day, last_day)
    chosen = days.groupBy("date").agg(F.min_by(
        F.struct("event_id", "occupancy_factor_min", "occupancy_factor_max"), F.col("event_id")).alias("e"))
    joined = date_range(spark, first_day, last_day).join(chosen, on="date", how="left")
    mid = (F.col("e.occupancy_factor_min") + F.col("e.occupancy_factor_max")) / 2
    return joined.select("date", F.col("e.event_id").alias("event_id"),
                         F.coalesce(mid, F.lit(1.0)).alias("factor"))


def term_context(spark: SparkSession, terms: DataFrame, events: DataFrame, first_day: dt.date,
                 last_day: dt.date) -> DataFrame:
    """Per date in a term: the term and the day's event fill factor."""
    factors = occupancy_factor_daily(spark, events, first_day, last_day)
    return active_term(terms, first_day, last_day).join(factors, on="date", how="inner").select(
        "date", "term_id", "term_name", F.col("factor").alias("occupancy_factor"))


def seed_key(category: str, start: str) -> F.Column:
    """MD5 hex of ``<category>|<year>|<MMdd>`` of the start date (null category as empty)."""
    return F.md5(F.concat_ws("|", F.coalesce(F.col(category), F.lit("")),
                             F.year(start).cast("string"), F.date_format(start, "MMdd")))


def assign_terms(events: DataFrame, terms: DataFrame) -> DataFrame:
    """Attach each event to the term containing its start date; drop events outside every term."""
    covered = broadcast_if_small(term_days(terms).select(
        F.col("date").alias("start_date"), "term_id", "term_name"))
    joined = events.drop("term_id").join(covered, on="start_date", how="inner")
    return joined.select("event_id", "term_id", "term_name", "event_name", "event_category", "start_date",
                         "end_date", seed_key("event_category", "start_date").alias("seed_key"))


def calendar_lookup(events: DataFrame, holidays: DataFrame, first_day: dt.date, last_day: dt.date,
                    room_type: str = "classroom") -> DataFrame:
    """Events starting in the range and holidays with a positive factor for ``room_type``."""
    if room_type not in HOLIDAY_ROOM_TYPES:
        raise ValueError(f"room_type must be one of {HOLIDAY_ROOM_TYPES}")
    ev = events.filter(F.col("start_date").between(F.lit(first_day), F.lit(last_day))).select(
        F.lit("event").alias("kind"), F.col("event_id").alias("item_id"), F.col("event_name").alias("name"),
        F.col("start_date").alias("day"), F.col("occupancy_factor").alias("factor"))
    col = f"occupancy_{room_type}"
    hol = holidays.filter(F.col("date").between(F.lit(first_day), F.lit(last_day)) & (F.col(col) > 0)).select(
        F.lit("holiday").alias("kind"), F.col("holiday_id").alias("item_id"), "name",
        F.col("date").alias("day"), F.col(col).alias("factor"))
    return ev.unionByName(hol).orderBy("day", "item_id")


def holiday_factor_by_room_type(holidays: DataFrame, rooms: DataFrame) -> DataFrame:
    """Holiday fill factor per holiday and room type (long form) with the rooms it affects."""
    stack = ", ".join(f"'{t}', occupancy_{t}" for t in HOLIDAY_ROOM_TYPES)
    long = holidays.selectExpr("date", "holiday_id",
                               f"stack({len(HOLIDAY_ROOM_TYPES)}, {stack}) AS (room_type, factor)")
    per_type = rooms.groupBy("room_type").agg(F.count(F.lit(1)).alias("rooms"),
                                              F.sum("capacity").alias("_capacity"))
    joined = long.join(broadcast_if_small(per_type), on="room_type", how="left")
    return joined.select(
        "date", "holiday_id", "room_type", "factor",
        F.coalesce("rooms", F.lit(0)).cast("long").alias("rooms"),
        F.when(F.col("factor").isNull(), F.lit(None).cast("double"))
        .otherwise(F.coalesce(F.col("_capacity").cast("double") * F.col("factor"), F.lit(0.0)))
        .alias("expected_capacity"))


def event_occupancy_by_venue(events: DataFrame, rooms: DataFrame) -> DataFrame:
    """Each event's named rooms (directly or through their building), day by day, with fill bounds."""
    venues = events.select("event_id", F.explode(F.array_distinct("venue_ids")).alias("venue"))
    room_ids = broadcast_if_small(rooms.select(F.col("room_id").alias("venue"), "room_id"))
    by_building = broadcast_if_small(rooms.select(F.col("building_id").alias("venue"), "room_id"))
    named = venues.join(room_ids, on="venue").unionByName(venues.join(by_building, on="venue")).select(
        "event_id", "room_id").distinct()
    spans = events.select("event_id", "start_date", "end_date", F.col("occupancy_factor_min").alias("factor_min"),
                          F.col("occupancy_factor_max").alias("factor_max"))
    days = interval_days(spans, "start_date", "end_date")
    return named.join(days, on="event_id").select(
        "event_id", "room_id", "date", "factor_min", "factor_max",
        ((F.col("factor_min") + F.col("factor_max")) / 2).alias("factor_mid"))
