"""Speed fines, stopped windows and accident alerts.

All three take any DataFrame with the report columns ``time, vehicle_id,
speed, highway_id, direction, segment, position`` and return a lazy
DataFrame, so the same code serves typed tables and decoded text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.schema import SPEED_LIMIT, STOPPED_REPORTS, STOPPED_SPAN

SPEED_FINE_COLUMNS = ["time", "vehicle_id", "highway_id", "segment", "direction", "speed"]
ACCIDENT_COLUMNS = [
    "start_time",
    "end_time",
    "vehicle_id",
    "highway_id",
    "segment",
    "direction",
    "position",
]
STOPPED_WINDOW_COLUMNS = [
    "start_time",
    "end_time",
    "span",
    "vehicle_id",
    "highway_id",
    "segment",
    "direction",
    "position",
]

# A stopping place: accidents are judged per vehicle, direction and position.
PLACE_KEY = ["vehicle_id", "direction", "position"]
# Order of the stopped reports of one place.
PLACE_ORDER = ["time", "highway_id", "segment"]


def speed_fines(reports: DataFrame, *, speed_limit: int = SPEED_LIMIT) -> DataFrame:
    """One fine per report whose speed is strictly above ``speed_limit``.

    Nothing is deduplicated: a retransmitted report is fined again. A NULL or
    negative speed is never a fine. The plan is a filter and a projection
    over the scan, with the filter pushed into the Parquet reader.
    """
    return reports.where(F.col("speed") > F.lit(speed_limit)).select(*SPEED_FINE_COLUMNS)


def stopped_windows(
    reports: DataFrame, *, window_size: int = STOPPED_REPORTS, emit_chunk: int = 1_000_000
) -> DataFrame:
    """Every run of ``window_size`` consecutive stopped reports at one place.

    Stopped reports (speed 0) are grouped by ``(vehicle_id, direction,
    position)`` and ordered by ``time, highway_id, segment``. One row per run
    of ``window_size`` consecutive reports, whatever their span: the run's
    first report gives ``start_time``, ``highway_id`` and ``segment``, its last
    gives ``end_time``. A place with n reports gives ``max(0, n - window_size +
    1)`` rows; exact duplicates are separate members of the order.

    Reports that tie on every ordering column are interchangeable, so the
    work is done on *ordering classes*: distinct ``(place, time, highway_id,
    segment)`` with their multiplicity. That collapses retransmitted copies
    with a map-side partial aggregate before any shuffle, and bounds a place's
    window by its distinct report times rather than its row count. A run is
    identified by the classes of its first and last member; for a class ``b``
    the first member of a run ending in it can only lie in ``b`` or in one of
    the ``window_size - 1`` classes before it, so each class is paired with at
    most ``window_size`` candidates and the number of runs between a pair is
    the overlap of two rank ranges.
    """
    back = window_size - 1
    stopped = reports.where(F.col("speed") == 0).select(*PLACE_KEY, *PLACE_ORDER)
    classes = stopped.groupBy(*PLACE_KEY, *PLACE_ORDER).agg(F.count(F.lit(1)).alias("m"))

    ordered = Window.partitionBy(*PLACE_KEY).orderBy(*PLACE_ORDER)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    cls = F.struct(
        F.col("time").alias("time"),
        F.col("highway_id").alias("highway_id"),
        F.col("segment").alias("segment"),
        F.col("m").alias("m"),
        F.coalesce(F.sum("m").over(before), F.lit(0)).alias("rank"),
    )
    classes = classes.withColumn("cls", cls).select(
        *PLACE_KEY,
        "cls",
        *[F.lag("cls", j).over(ordered).alias(f"_prev{j}") for j in range(1, back + 1)],
    )
    candidates = [F.col("cls")] + [F.col(f"_prev{j}") for j in range(1, back + 1)]
    paired = classes.select(
        *PLACE_KEY,
        F.col("cls").alias("last"),
        F.explode(F.filter(F.array(*candidates), lambda c: c.isNotNull())).alias("first"),
    )
    # Members of class `last` hold ranks [r, r + m - 1]; a run ending at rank k
    # starts at k - back, so its first member ranges over [r - back, r + m - 1 - back].
    lo = F.greatest(F.col("last.rank") - back, F.col("first.rank"))
    hi = F.least(
        F.col("last.rank") + F.col("last.m") - 1 - back,
        F.col("first.rank") + F.col("first.m") - 1,
    )
    runs = paired.withColumn("runs", hi - lo + 1).where(F.col("runs") > 0)
    # A pair stands for `runs` identical result rows. They are emitted in two
    # levels, chunks of at most `emit_chunk` rows each, so a report copied a
    # huge number of times never needs one array of all its rows.
    last_chunk = F.floor((F.col("runs") - 1) / F.lit(emit_chunk))
    chunked = runs.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk))).withColumn(
        "runs", F.least(F.lit(emit_chunk).cast("long"), F.col("runs") - F.col("_chunk") * F.lit(emit_chunk))
    )
    return chunked.select(
        F.col("first.time").alias("start_time"),
        F.col("last.time").alias("end_time"),
        (F.col("last.time") - F.col("first.time")).alias("span"),
        "vehicle_id",
        F.col("first.highway_id").alias("highway_id"),
        F.col("first.segment").alias("segment"),
        "direction",
        "position",
        F.explode(F.array_repeat(F.lit(0), F.col("runs").cast("int"))).alias("_copy"),
    ).drop("_copy")


def accidents(
    reports: DataFrame,
    *,
    stopped_reports: int = STOPPED_REPORTS,
    stopped_span: int = STOPPED_SPAN,
) -> DataFrame:
    """Accident alerts: runs of stopped reports at one place spanning exactly ``stopped_span``.

    Only the end points are compared, so 0, 10, 20, 90 is an accident. Runs
    overlap, so a regular stop of n reports gives n - 3 alerts; a duplicate
    shrinks the span and can hide one. Moving reports are filtered out
    before the run is formed and therefore never break it.
    """
    runs = stopped_windows(reports, window_size=stopped_reports)
    return runs.where(F.col("span") == F.lit(stopped_span)).select(*ACCIDENT_COLUMNS)


# Reference SQL over the position_reports table, for testing the detectors
# against an independent engine.
SPEED_FINES_SQL = """
SELECT time, vehicle_id, highway_id, segment, direction, speed
FROM position_reports
WHERE speed > 90
"""

STOPPED_WINDOWS_SQL = """
SELECT * FROM (
  SELECT LAG(time, 3) OVER w AS start_time, time AS end_time,
         time - LAG(time, 3) OVER w AS span, vehicle_id,
         LAG(highway_id, 3) OVER w AS highway_id, LAG(segment, 3) OVER w AS segment,
         direction, position
  FROM position_reports
  WHERE speed = 0
  WINDOW w AS (PARTITION BY vehicle_id, direction, position
               ORDER BY time, highway_id, segment)
) t
WHERE start_time IS NOT NULL
"""

ACCIDENTS_SQL = """
SELECT start_time, end_time, vehicle_id, highway_id, segment, direction, position
FROM (""" + STOPPED_WINDOWS_SQL + """) runs
WHERE span = 90
"""
