"""Calendar jobs.  Date ranges default to the span of the table each job
reads; ``*_SQL`` constants are DuckDB oracles for those defaults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.operators import calendar as ops
from campuspulse.sources.stored import StoredTable, kept_table
from campuspulse.sources.tables import Tables

_TERM_DAYS = """
term_days AS (
  SELECT date, min(term_id) AS term_id, arg_min(term_name, term_id) AS term_name,
         arg_min(term_type, term_id) AS term_type, arg_min(year, term_id) AS year
  FROM (SELECT term_id, term_name, term_type, year,
               unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS date
        FROM academic_terms WHERE start_date <= end_date)
  GROUP BY date
)"""

_EVENT_FACTORS = """
event_dates AS (
  SELECT unnest(generate_series((SELECT min(start_date) FROM calendar_events),
                                (SELECT max(end_date) FROM calendar_events), INTERVAL 1 DAY))::DATE AS date
),
covering AS (
  SELECT date, min(event_id) AS event_id,
         arg_min({'lo': occupancy_factor_min, 'hi': occupancy_factor_max}, event_id) AS b
  FROM (SELECT event_id, occupancy_factor_min, occupancy_factor_max,
               unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS date
        FROM calendar_events WHERE start_date <= end_date)
  GROUP BY date
),
factors AS (
  SELECT d.date, c.event_id, coalesce((c.b.lo + c.b.hi) / 2, 1.0) AS factor
  FROM event_dates d LEFT JOIN covering c ON d.date = c.date
)"""

ACTIVE_TERM_SQL = "WITH " + _TERM_DAYS + " SELECT date, term_id, term_name, term_type, year FROM term_days"

OCCUPANCY_FACTOR_DAILY_SQL = "WITH " + _EVENT_FACTORS + " SELECT date, event_id, factor FROM factors"

TERM_CONTEXT_SQL = "WITH " + _TERM_DAYS + "," + _EVENT_FACTORS.replace(
    "(SELECT min(start_date) FROM calendar_events)", "(SELECT min(start_date) FROM academic_terms)").replace(
    "(SELECT max(end_date) FROM calendar_events)", "(SELECT max(end_date) FROM academic_terms)") + """
SELECT t.date, t.term_id, t.term_name, f.factor AS occupancy_factor
FROM term_days t JOIN factors f ON t.date = f.date
"""

ASSIGN_TERMS_SQL = "WITH " + _TERM_DAYS + """
SELECT e.event_id, t.term_id, t.term_name, e.event_name, e.event_category, e.start_date, e.end_date,
       md5(coalesce(e.event_category, '') || '|' || CAST(year(e.start_date) AS VARCHAR) || '|'
           || strftime(e.start_date, '%m%d')) AS seed_key
FROM calendar_events e JOIN term_days t ON e.start_date = t.date
"""

CALENDAR_LOOKUP_SQL = """
WITH span AS (
  SELECT least((SELECT min(start_date) FROM calendar_events), (SELECT min(date) FROM holidays)) AS lo,
         greatest((SELECT max(start_date) FROM calendar_events), (SELECT max(date) FROM holidays)) AS hi
)
SELECT * FROM (
  SELECT 'event' AS kind, event_id AS item_id, event_name AS name, start_date AS day, occupancy_factor AS factor
  FROM calendar_events, span WHERE start_date BETWEEN span.lo AND span.hi
  UNION ALL
  SELECT 'holiday', holiday_id, name, date, occupancy_canteen
  FROM holidays, span WHERE date BETWEEN span.lo AND span.hi AND occupancy_canteen > 0
) ORDER BY day, item_id
"""

HOLIDAY_FACTOR_BY_ROOM_TYPE_SQL = """
WITH long AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT date, holiday_id, '{t}' AS room_type, occupancy_{t} AS factor FROM holidays"
    for t in ops.HOLIDAY_ROOM_TYPES) + """
), per_type AS (
  SELECT room_type, count(*) AS rooms, sum(capacity) AS cap FROM rooms GROUP BY room_type
)
SELECT l.date, l.holiday_id, l.room_type, l.factor, coalesce(p.rooms, 0) AS rooms,
       CASE WHEN l.factor IS NULL THEN NULL ELSE coalesce(p.cap * l.factor, 0.0) END AS expected_capacity
FROM long l LEFT JOIN per_type p ON l.room_type = p.room_type
"""

EVENT_OCCUPANCY_BY_VENUE_SQL = """
WITH venues AS (
  SELECT DISTINCT event_id, unnest(venue_ids) AS venue FROM calendar_events
), named AS (
  SELECT DISTINCT v.event_id, r.room_id FROM venues v JOIN rooms r ON v.venue = r.room_id
  UNION
  SELECT DISTINCT v.event_id, r.room_id FROM venues v JOIN rooms r ON v.venue = r.building_id
), days AS (
  SELECT event_id, occupancy_factor_min AS factor_min, occupancy_factor_max AS factor_max,
         unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS date
  FROM calendar_events WHERE start_date <= end_date
)
SELECT n.event_id, n.room_id, d.date, d.factor_min, d.factor_max, (d.factor_min + d.factor_max) / 2 AS factor_mid
FROM named n JOIN days d ON n.event_id = d.event_id
"""


def _span(df: DataFrame, lo: str, hi: str) -> tuple[dt.date, dt.date]:
    row = df.agg(F.min(lo), F.max(hi)).first()
    return row[0], row[1]


def active_term(spark: SparkSession, base: str, first_day=None, last_day=None) -> DataFrame:
    """The term of each date (default range: the span of the terms table)."""
    terms = Tables(spark, base).academic_terms
    if first_day is None or last_day is None:
        first_day, last_day = _span(terms, "start_date", "end_date")
    return ops.active_term(terms, first_day, last_day)


def occupancy_factor_daily(spark: SparkSession, base: str, first_day=None, last_day=None) -> DataFrame:
    """Event fill factor of each date (default range: the span of the events table)."""
    events = Tables(spark, base).calendar_events
    if first_day is None or last_day is None:
        first_day, last_day = _span(events, "start_date", "end_date")
    return ops.occupancy_factor_daily(spark, events, first_day, last_day)


def term_context(spark: SparkSession, base: str, first_day=None, last_day=None) -> DataFrame:
    """Per date in a term: term and event fill factor (default range: the terms' span)."""
    t = Tables(spark, base)
    if first_day is None or last_day is None:
        first_day, last_day = _span(t.academic_terms, "start_date", "end_date")
    return ops.term_context(spark, t.academic_terms, t.calendar_events, first_day, last_day)


def assign_terms(spark: SparkSession, base: str, incoming: DataFrame | None = None) -> DataFrame:
    """Incoming events (default: the calendar's own) with their containing term and seed key.

    Those with a new ``event_id`` are added to the calendar that this job keeps; a
    stored event stays as it is, so a rerun adds none.
    """
    t = Tables(spark, base)
    incoming = t.calendar_events if incoming is None else incoming
    assigned = ops.assign_terms(incoming, t.academic_terms)
    complete = incoming.drop("term_id", "seed_key").join(assigned.select("event_id", "term_id", "seed_key"), on="event_id")
    kept_calendar(spark, base).insert(complete, ["event_id"], first=t.calendar_events)
    return assigned


def kept_calendar(spark: SparkSession, base: str) -> StoredTable:
    """The calendar table with the events that :func:`assign_terms` has added."""
    return kept_table(spark, base, "calendar_events")


def calendar_lookup(spark: SparkSession, base: str, first_day=None, last_day=None,
                    room_type: str = "canteen") -> DataFrame:
    """Events starting in the range and holidays open to ``room_type`` (default range: both tables' span)."""
    t = Tables(spark, base)
    if first_day is None or last_day is None:
        e_lo, e_hi = _span(t.calendar_events, "start_date", "start_date")
        h_lo, h_hi = _span(t.holidays, "date", "date")
        first_day = min(d for d in (e_lo, h_lo) if d is not None)
        last_day = max(d for d in (e_hi, h_hi) if d is not None)
    return ops.calendar_lookup(t.calendar_events, t.holidays, first_day, last_day, room_type)


def holiday_factor_by_room_type(spark: SparkSession, base: str) -> DataFrame:
    """Holiday fill factor per holiday and room type with the rooms affected."""
    t = Tables(spark, base)
    return ops.holiday_factor_by_room_type(t.holidays, t.rooms)


def event_occupancy_by_venue(spark: SparkSession, base: str) -> DataFrame:
    """Events expanded to their rooms, day by day."""
    t = Tables(spark, base)
    return ops.event_occupancy_by_venue(t.calendar_events, t.rooms)
