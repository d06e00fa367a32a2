"""Congestion tolls: what a vehicle pays for each busy segment that it enters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.detectors import ACCIDENTS_SQL, accidents
from roadlens.operators.sessions import TRIP_KEY, sessionize
from roadlens.schema import SESSION_GAP

ROAD = ["highway_id", "direction", "segment"]
TOLL_SPEED = 40  # mph; a segment is congested if its mean speed was below
TOLL_MINUTES = 5  # minutes before the entry over which speeds are averaged
SEGMENTS_AHEAD = 4  # segments after the entered one whose accidents waive the toll


def segment_entries(reports: DataFrame, *, gap: int = SESSION_GAP) -> DataFrame:
    """The first report of each trip on each segment: vehicle_id, highway_id, direction, segment, time.

    A slot of ``gap + 1`` seconds never holds reports of two trips of a vehicle, so
    trips are entered once for each slot that they touch and found by equality. The
    reports of an id that many vehicles share are spread over its slots.
    """
    slot = lambda time: F.floor(time / F.lit(gap + 1))
    trips = sessionize(reports.select(*TRIP_KEY, "time"), TRIP_KEY, [], gap=gap).select(
        *TRIP_KEY, F.col("start_time").alias("_trip"), F.explode(F.sequence(slot(F.col("start_time")), slot(F.col("end_time")))).alias("_slot")
    )
    firsts = reports.groupBy(*TRIP_KEY, "segment", slot(F.col("time")).alias("_slot")).agg(F.min("time").alias("time"))
    entries = firsts.join(trips, [*TRIP_KEY, "_slot"]).groupBy(*TRIP_KEY, "segment", "_trip").agg(F.min("time").alias("time"))
    return entries.drop("_trip")


def congestion_tolls(
    reports: DataFrame,
    *,
    toll_speed: int = TOLL_SPEED,
    minutes: int = TOLL_MINUTES,
    segments_ahead: int = SEGMENTS_AHEAD,
) -> DataFrame:
    """One row for each trip and segment with the toll due at the trip's first report there, in cents.

    ``vehicles`` reported from the segment in the minute before, and ``mean_speed`` is that
    of the last ``minutes``, or null without valid speeds. The toll is one cent a vehicle
    where the mean lay below ``toll_speed``, and 0 elsewhere or if an accident was reported
    in the minute before on the segment or the next ``segments_ahead`` in driving direction.

    Each minute of a segment hands its sums on to the minutes that ask for them. That
    table has at most one row for each segment and minute, however many vehicles drive.
    """
    minute = lambda time: F.floor(time / 60)
    valid = F.when(F.col("speed") >= 0, F.col("speed"))
    per_vehicle = reports.groupBy(*ROAD, minute(F.col("time")).alias("at"), "vehicle_id").agg(
        F.count(valid).alias("n"), F.sum(valid).alias("sum")
    )
    cells = per_vehicle.groupBy(*ROAD, "at").agg(F.count("*").alias("vehicles"), F.sum("n").alias("n"), F.sum("sum").alias("sum"))
    traffic = cells.select(
        *ROAD, "at", "vehicles", "n", "sum", F.explode(F.sequence(F.lit(1), F.lit(minutes))).alias("later")
    ).select(
        *ROAD,
        (F.col("at") + F.col("later")).alias("minute"),
        F.when(F.col("later") == 1, F.col("vehicles")).alias("vehicles"),
        "n",
        "sum",
        F.lit(False).alias("accident"),
    )
    # Vehicles in direction 0 come from lower segments, those in direction 1 from higher ones.
    behind = F.when(F.col("direction") == 0, F.lit(-1)).otherwise(F.lit(1))
    none = F.lit(None).cast("long")
    warned = accidents(reports).select(
        "highway_id",
        "direction",
        F.explode(F.sequence(F.col("segment"), F.col("segment") + behind * F.lit(segments_ahead))).alias("segment"),
        (minute(F.col("end_time")) + 1).alias("minute"),
        none.alias("vehicles"),
        none.alias("n"),
        none.alias("sum"),
        F.lit(True).alias("accident"),
    )
    before = traffic.unionByName(warned).groupBy(*ROAD, "minute").agg(
        F.max("vehicles").alias("vehicles"), (F.sum("sum") / F.sum("n")).alias("mean_speed"), F.max("accident").alias("accident")
    )
    entries = segment_entries(reports).withColumn("minute", minute(F.col("time")))
    found = entries.join(before, [*ROAD, "minute"], "left").select(
        *TRIP_KEY,
        "segment",
        "time",
        F.coalesce("vehicles", F.lit(0)).cast("long").alias("vehicles"),
        "mean_speed",
        F.coalesce("accident", F.lit(False)).alias("accident_ahead"),
    )
    due = (F.col("mean_speed") < F.lit(toll_speed)) & ~F.col("accident_ahead")
    return found.withColumn("toll", F.when(due, F.col("vehicles")).otherwise(F.lit(0).cast("long")))


# Reference SQL over position_reports, by plain windows and range joins.
CONGESTION_TOLLS_SQL = f"""
WITH marked AS (
  SELECT *, CASE WHEN time - LAG(time) OVER (PARTITION BY vehicle_id, highway_id, direction
                                             ORDER BY time) <= 31 THEN 0 ELSE 1 END AS opens
  FROM position_reports
), numbered AS (
  SELECT *, SUM(opens) OVER (PARTITION BY vehicle_id, highway_id, direction ORDER BY time
                             ROWS UNBOUNDED PRECEDING) AS trip
  FROM marked
), entries AS (
  SELECT vehicle_id, highway_id, direction, segment, MIN(time) AS time, MIN(time) // 60 AS minute
  FROM numbered GROUP BY vehicle_id, highway_id, direction, segment, trip
), asked AS (
  SELECT DISTINCT highway_id, direction, segment, minute FROM entries
), traffic AS (
  SELECT a.highway_id, a.direction, a.segment, a.minute,
         COUNT(DISTINCT r.vehicle_id) FILTER (r.time // 60 = a.minute - 1) AS vehicles,
         AVG(r.speed) FILTER (r.speed >= 0) AS mean_speed
  FROM asked a LEFT JOIN position_reports r
    ON r.highway_id = a.highway_id AND r.direction = a.direction AND r.segment = a.segment
   AND r.time // 60 BETWEEN a.minute - 5 AND a.minute - 1
  GROUP BY ALL
), warned AS (
  SELECT DISTINCT a.highway_id, a.direction, a.segment, a.minute
  FROM asked a JOIN ({ACCIDENTS_SQL}) c
    ON c.highway_id = a.highway_id AND c.direction = a.direction AND c.end_time // 60 = a.minute - 1
   AND CASE WHEN a.direction = 0 THEN c.segment - a.segment ELSE a.segment - c.segment END BETWEEN 0 AND 4
)
SELECT e.vehicle_id, e.highway_id, e.direction, e.segment, e.time, t.vehicles, t.mean_speed,
       w.minute IS NOT NULL AS accident_ahead,
       CASE WHEN t.mean_speed < 40 AND w.minute IS NULL THEN t.vehicles ELSE 0 END AS toll
FROM entries e JOIN traffic t USING (highway_id, direction, segment, minute)
LEFT JOIN warned w USING (highway_id, direction, segment, minute)
"""
