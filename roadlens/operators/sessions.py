"""Sessions of reports: zone passes, average-speed fines and trips.

A session is a maximal run of one key's reports, ordered by time, in which
each report comes at most ``gap`` seconds after the previous one. Equal times
stay together; a larger gap starts a new session.

The split is computed in three steps that keep a hot key (the shared
placeholder transponder, say) from landing whole in one task:

1. Reports are grouped by key and *time bucket* of ``gap + 1`` seconds. Two
   integer times in one bucket differ by at most ``gap``, so a bucket never
   holds a session boundary and can be summarised by a plain aggregate.
   Spark runs it as a map-side partial aggregate followed by a shuffle on
   ``(key, bucket)``, which spreads a hot key over all its buckets.
2. The bucket summaries of a key (at most one per ``gap + 1`` seconds of the
   period, however many rows it has) are ordered by bucket; a summary opens
   a session when its first time is more than ``gap`` after the previous
   summary's last time, and a running sum numbers the sessions.
3. Summaries are merged per session; this reuses the key partitioning of
   step 2 and needs no further shuffle.

Measures must therefore be mergeable: counts and sums add, minima and maxima
combine, and small sets (of segments) are unioned.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.expressions import average_speed
from roadlens.schema import AVG_SPEED_LIMIT, FIRST_SEGMENT, LAST_SEGMENT, SESSION_GAP

TRIP_KEY = ["vehicle_id", "highway_id", "direction"]


@dataclass(frozen=True)
class Measure:
    """A mergeable session measure: a per-bucket aggregate and how to combine buckets."""

    name: str
    partial: Column
    merge: Callable[[Column], Column]


def count_rows(name: str = "reports") -> Measure:
    return Measure(name, F.count(F.lit(1)), F.sum)


def count_where(name: str, condition: Column) -> Measure:
    return Measure(name, F.count(F.when(condition, F.lit(1))), F.sum)


def minimum(name: str, column: str) -> Measure:
    return Measure(name, F.min(column), F.min)


def maximum(name: str, column: str) -> Measure:
    return Measure(name, F.max(column), F.max)


def merged_sets(sets: Column) -> Column:
    """Aggregate: the distinct elements of arrays of few values."""
    return F.array_distinct(F.flatten(F.collect_set(sets)))


def distinct_values(name: str, column: str) -> Measure:
    """The set of distinct values of a column; use only for columns of few values."""
    return Measure(name, F.collect_set(column), merged_sets)


def sessionize(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure],
    *,
    gap: int = SESSION_GAP,
    time_col: str = "time",
) -> DataFrame:
    """One row per session of ``rows`` per ``keys``: keys, start_time, end_time and the measures.

    ``time_col`` must hold integer seconds; NULL times are left out.
    """
    keys = list(keys)
    width = gap + 1
    bucketed = rows.where(F.col(time_col).isNotNull()).withColumn(
        "_bucket", F.floor(F.col(time_col) / F.lit(width))
    )
    buckets = bucketed.groupBy(*keys, "_bucket").agg(
        F.min(time_col).alias("_first"),
        F.max(time_col).alias("_last"),
        *[m.partial.alias(m.name) for m in measures],
    )
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    opens = F.when(
        (F.col("_first") - F.lag("_last").over(by_bucket)) <= F.lit(gap), F.lit(0)
    ).otherwise(F.lit(1))
    numbered = buckets.withColumn("_opens", opens).withColumn(
        "_session",
        F.sum("_opens").over(by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    return numbered.groupBy(*keys, "_session").agg(
        F.min("_first").alias("start_time"),
        F.max("_last").alias("end_time"),
        *[m.merge(F.col(m.name)).alias(m.name) for m in measures],
    ).drop("_session")


def _in_zone(first_segment: int, last_segment: int) -> Column:
    return F.col("segment").between(F.lit(first_segment), F.lit(last_segment))


def zone_sessions(
    reports: DataFrame,
    *,
    first_segment: int = FIRST_SEGMENT,
    last_segment: int = LAST_SEGMENT,
    gap: int = SESSION_GAP,
) -> DataFrame:
    """Every session of in-zone reports per vehicle, highway and direction, before any filter.

    Reported speed is ignored. Columns: vehicle_id, highway_id, direction,
    start_time, end_time, reports, segments (distinct segment values),
    min_position, max_position.
    """
    zone_rows = reports.where(_in_zone(first_segment, last_segment)).select(
        *TRIP_KEY, "time", "segment", "position"
    )
    sessions = sessionize(
        zone_rows,
        TRIP_KEY,
        [
            count_rows("reports"),
            distinct_values("segment_set", "segment"),
            minimum("min_position", "position"),
            maximum("max_position", "position"),
        ],
        gap=gap,
    )
    return sessions.select(
        *TRIP_KEY,
        "start_time",
        "end_time",
        F.col("reports").cast("long").alias("reports"),
        F.size("segment_set").alias("segments"),
        "min_position",
        "max_position",
    )


def complete_passes(sessions: DataFrame, segments_needed: int | Column) -> DataFrame:
    """Sessions that cover every zone segment: at least that many reports and distinct segments."""
    needed = segments_needed if isinstance(segments_needed, Column) else F.lit(segments_needed)
    return sessions.where((F.col("reports") >= needed) & (F.col("segments") >= needed))


def with_average_speed(passes: DataFrame) -> DataFrame:
    """Adds metres (max - min position, taken independently of time) and avg_speed."""
    metres = F.col("max_position").cast("long") - F.col("min_position").cast("long")
    return passes.withColumn("metres", metres).withColumn(
        "avg_speed", average_speed(F.col("metres"), F.col("start_time"), F.col("end_time"))
    )


def zone_passes(
    reports: DataFrame,
    *,
    first_segment: int = FIRST_SEGMENT,
    last_segment: int = LAST_SEGMENT,
    avg_speed_limit: int = AVG_SPEED_LIMIT,
    gap: int = SESSION_GAP,
) -> DataFrame:
    """Every complete pass of the zone with its average speed, fined or not."""
    sessions = zone_sessions(
        reports, first_segment=first_segment, last_segment=last_segment, gap=gap
    )
    passes = with_average_speed(complete_passes(sessions, last_segment - first_segment + 1))
    fined = F.coalesce(F.col("avg_speed") > F.lit(avg_speed_limit), F.lit(False))
    return passes.select(
        *TRIP_KEY, "start_time", "end_time", "metres", "avg_speed", fined.alias("fined")
    )


AVG_SPEED_FINE_COLUMNS = [
    "start_time",
    "end_time",
    "vehicle_id",
    "highway_id",
    "direction",
    "avg_speed",
]


def avg_speed_fines(
    reports: DataFrame,
    *,
    first_segment: int = FIRST_SEGMENT,
    last_segment: int = LAST_SEGMENT,
    avg_speed_limit: int = AVG_SPEED_LIMIT,
    gap: int = SESSION_GAP,
) -> DataFrame:
    """Average-speed fines: complete passes of the zone above ``avg_speed_limit``.

    A pass of zero duration that covered distance is infinitely fast and
    fined; one that covered none has no speed and is not.
    """
    passes = zone_passes(
        reports,
        first_segment=first_segment,
        last_segment=last_segment,
        avg_speed_limit=avg_speed_limit,
        gap=gap,
    )
    return passes.where("fined").select(*AVG_SPEED_FINE_COLUMNS)


def fines_of(sessions: DataFrame, segments_needed: int, avg_speed_limit: int) -> DataFrame:
    """Average-speed fines among sessions that keep the set of their ``segments``."""
    passes = complete_passes(sessions.withColumn("segments", F.size("segments")), segments_needed)
    fined = with_average_speed(passes).where(F.col("avg_speed") > F.lit(avg_speed_limit))
    return fined.select(*AVG_SPEED_FINE_COLUMNS)


def trip_sessions(reports: DataFrame, *, gap: int = SESSION_GAP) -> DataFrame:
    """Trips: sessions of all reports per vehicle, highway and direction, over the whole road.

    ``avg_speed`` is NULL for a trip of zero duration. The shared
    placeholder id yields merged trips of many vehicles; they are kept.
    """
    rows = reports.select(*TRIP_KEY, "time", "speed", "position")
    trips = sessionize(
        rows,
        TRIP_KEY,
        [
            count_rows("reports"),
            minimum("min_position", "position"),
            maximum("max_position", "position"),
            maximum("max_speed", "speed"),
            count_where("stopped_reports", F.col("speed") == 0),
        ],
        gap=gap,
    )
    metres = F.col("max_position").cast("long") - F.col("min_position").cast("long")
    return trips.select(
        *TRIP_KEY,
        "start_time",
        "end_time",
        F.col("reports").cast("long").alias("reports"),
        metres.alias("metres"),
        average_speed(metres, F.col("start_time"), F.col("end_time"), infinite_when_instant=False).alias(
            "avg_speed"
        ),
        "max_speed",
        F.col("stopped_reports").cast("long").alias("stopped_reports"),
    )


def trip_speed_fines(
    reports: DataFrame, *, avg_speed_limit: int = AVG_SPEED_LIMIT, gap: int = SESSION_GAP
) -> DataFrame:
    """Trips over the whole road whose average speed exceeds ``avg_speed_limit``.

    A trip of zero duration that covered distance is infinitely fast and fined.
    """
    trips = trip_sessions(reports, gap=gap).withColumn(
        "avg_speed", average_speed(F.col("metres"), F.col("start_time"), F.col("end_time"))
    )
    return trips.where(F.col("avg_speed") > F.lit(avg_speed_limit)).select(*AVG_SPEED_FINE_COLUMNS)


# Reference SQL over the position_reports table: sessions by a running count
# of gaps, for testing the bucketed sessionization against another engine.
ZONE_SESSIONS_SQL = """
WITH zone AS (
  SELECT * FROM position_reports WHERE segment BETWEEN 52 AND 56
), marked AS (
  SELECT *, CASE WHEN time - LAG(time) OVER (PARTITION BY vehicle_id, highway_id, direction
                                             ORDER BY time) <= 31 THEN 0 ELSE 1 END AS opens
  FROM zone
), numbered AS (
  SELECT *, SUM(opens) OVER (PARTITION BY vehicle_id, highway_id, direction ORDER BY time
                             ROWS UNBOUNDED PRECEDING) AS sid
  FROM marked
)
SELECT vehicle_id, highway_id, direction, MIN(time) AS start_time, MAX(time) AS end_time,
       COUNT(*) AS reports, CAST(COUNT(DISTINCT segment) AS INTEGER) AS segments,
       MIN(position) AS min_position, MAX(position) AS max_position
FROM numbered
GROUP BY vehicle_id, highway_id, direction, sid
"""

ZONE_PASSES_SQL = """
WITH passes AS (
  SELECT vehicle_id, highway_id, direction, start_time, end_time,
         CAST(max_position AS BIGINT) - min_position AS metres
  FROM (""" + ZONE_SESSIONS_SQL + """) s
  WHERE reports >= 5 AND segments >= 5
), rated AS (
  SELECT *, CASE WHEN end_time > start_time
                   THEN CAST(metres AS DOUBLE) / CAST(end_time - start_time AS DOUBLE)
                        * CAST('2.23693629' AS DOUBLE)
                 WHEN metres > 0 THEN CAST('Infinity' AS DOUBLE) END AS avg_speed
  FROM passes
)
SELECT vehicle_id, highway_id, direction, start_time, end_time, metres, avg_speed,
       COALESCE(avg_speed > 60, false) AS fined
FROM rated
"""

AVG_SPEED_FINES_SQL = """
SELECT start_time, end_time, vehicle_id, highway_id, direction, avg_speed
FROM (""" + ZONE_PASSES_SQL + """) p
WHERE fined
"""

TRIP_SESSIONS_SQL = """
WITH marked AS (
  SELECT *, CASE WHEN time - LAG(time) OVER (PARTITION BY vehicle_id, highway_id, direction
                                             ORDER BY time) <= 31 THEN 0 ELSE 1 END AS opens
  FROM position_reports
), numbered AS (
  SELECT *, SUM(opens) OVER (PARTITION BY vehicle_id, highway_id, direction ORDER BY time
                             ROWS UNBOUNDED PRECEDING) AS sid
  FROM marked
), trips AS (
  SELECT vehicle_id, highway_id, direction, MIN(time) AS start_time, MAX(time) AS end_time,
         COUNT(*) AS reports, CAST(MAX(position) AS BIGINT) - MIN(position) AS metres,
         MAX(speed) AS max_speed, COUNT(*) FILTER (WHERE speed = 0) AS stopped_reports
  FROM numbered
  GROUP BY vehicle_id, highway_id, direction, sid
)
SELECT vehicle_id, highway_id, direction, start_time, end_time, reports, metres,
       CASE WHEN end_time > start_time
              THEN CAST(metres AS DOUBLE) / CAST(end_time - start_time AS DOUBLE)
                   * CAST('2.23693629' AS DOUBLE) END AS avg_speed,
       max_speed, stopped_reports
FROM trips
"""

# Reference SQL: trips above 60 mph on average; instant ones that covered distance count as infinitely fast.
TRIP_SPEED_FINES_SQL = f"""
SELECT start_time, end_time, vehicle_id, highway_id, direction,
       COALESCE(avg_speed, CAST('Infinity' AS DOUBLE)) AS avg_speed
FROM ({TRIP_SESSIONS_SQL}) trips
WHERE avg_speed > 60 OR (avg_speed IS NULL AND metres > 0)
"""
