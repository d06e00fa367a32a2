"""What happens around trips: ramp-to-ramp flows, traffic at accidents, and penalty notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.analytics import ACCIDENT_EPISODES_SQL
from roadlens.operators.joins import broadcast_if_small
from roadlens.operators.quality import SHARED_TRANSPONDER_IDS_SQL, shared_transponder_ids
from roadlens.operators.sessions import AVG_SPEED_FINES_SQL, TRIP_KEY, Measure, avg_speed_fines, count_where, sessionize
from roadlens.schema import SESSION_GAP, SPEED_LIMIT

ENTRY_LANE, EXIT_LANE = 0, 4

EPISODE = ["vehicle_id", "direction", "position", "start_time", "end_time", "highway_id", "segment"]


def entry_exit_flows(reports: DataFrame, *, slot_seconds: int = 300) -> DataFrame:
    """Trips between each entry and exit ramp, with distinct vehicles and mean travel time.

    A trip is an exit report that directly follows an entry report among a
    vehicle's ramp reports. Neighbours are paired inside slots of
    ``slot_seconds``, and the first report of a slot with the last one of the
    slot before, so the shared placeholder id is never ordered in one task.
    """
    at = F.struct("time", "lane", "position", "segment")
    ramps = reports.where(F.col("lane").isin(ENTRY_LANE, EXIT_LANE)).select(
        *TRIP_KEY, F.floor(F.col("time") / F.lit(slot_seconds)).alias("slot"), at.alias("at")
    )
    inside = ramps.select(*TRIP_KEY, F.lag("at").over(Window.partitionBy(*TRIP_KEY, "slot").orderBy("at")).alias("before"), "at")
    slots = ramps.groupBy(*TRIP_KEY, "slot").agg(F.min("at").alias("at"), F.max("at").alias("last"))
    between = slots.select(*TRIP_KEY, F.lag("last").over(Window.partitionBy(*TRIP_KEY).orderBy("slot")).alias("before"), "at")
    trips = inside.unionByName(between).where((F.col("before.lane") == ENTRY_LANE) & (F.col("at.lane") == EXIT_LANE))
    ramp_pair = ["highway_id", "direction", "entry_segment", "exit_segment"]
    per_vehicle = (
        trips.withColumn("entry_segment", F.col("before.segment"))
        .withColumn("exit_segment", F.col("at.segment"))
        .groupBy(*ramp_pair, "vehicle_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("at.time") - F.col("before.time")).alias("seconds"))
    )
    return per_vehicle.groupBy(*ramp_pair).agg(
        F.sum("n").alias("trips"),
        F.count(F.lit(1)).alias("vehicles"),
        (F.sum("seconds").cast("double") / F.sum("n")).alias("mean_duration"),
    )


def accident_impact(reports: DataFrame, episodes: DataFrame, *, before_seconds: int = 900) -> DataFrame:
    """Other vehicles' reports and mean speed on an accident's segment, before it and during it.

    ``episodes`` are read several times, so pass a stored table. Each is
    entered in the time slots that it touches and meets only the reports of
    those slots on its segment; episodes without such reports have counts of 0.
    """
    slot = lambda time: F.floor(time / F.lit(before_seconds))
    since = F.col("start_time") - F.lit(before_seconds)
    windows = episodes.select(*EPISODE, F.explode(F.sequence(slot(since), slot(F.col("end_time")))).alias("_slot"))
    others = reports.where("speed >= 0").select(
        *[F.col(c).alias(f"_{c}") for c in ("highway_id", "direction", "segment", "vehicle_id", "time", "speed")],
        slot(F.col("time")).alias("_at"),
    )
    near = (
        (F.col("_at") == F.col("_slot"))
        & (F.col("_highway_id") == F.col("highway_id"))
        & (F.col("_direction") == F.col("direction"))
        & (F.col("_segment") == F.col("segment"))
        & (F.col("_vehicle_id") != F.col("vehicle_id"))
        & F.col("_time").between(since, F.col("end_time"))
    )
    met = others.join(broadcast_if_small(windows), near).select(*EPISODE, "_time", F.col("_speed").cast("long").alias("_speed"))
    none = episodes.select(*EPISODE, F.lit(None).cast("long").alias("_time"), F.lit(None).cast("long").alias("_speed"))
    early = F.when(F.col("_time") < F.col("start_time"), F.col("_speed"))
    late = F.when(F.col("_time") >= F.col("start_time"), F.col("_speed"))
    return met.unionByName(none).groupBy(*EPISODE).agg(
        F.count(early).alias("reports_before"),
        F.count(late).alias("reports_during"),
        F.avg(early).alias("mean_speed_before"),
        F.avg(late).alias("mean_speed_during"),
    )


def penalty_notices(reports: DataFrame, *, speed_limit: int = SPEED_LIMIT, gap: int = SESSION_GAP) -> DataFrame:
    """One notice for each trip with speed fines and for each average-speed fine.

    Notices to ids that several vehicles share have status ``held``, because
    the offender is unknown; all others are ``issued``.
    """
    fined = F.col("speed") > F.lit(speed_limit)
    trips = sessionize(
        reports.select(*TRIP_KEY, "time", "speed"),
        TRIP_KEY,
        [
            count_where("fines", fined),
            Measure("first_fine", F.min(F.when(fined, F.col("time"))), F.min),
            Measure("last_fine", F.max(F.when(fined, F.col("time"))), F.max),
            Measure("top_speed", F.max(F.when(fined, F.col("speed"))), F.max),
        ],
        gap=gap,
    )
    speeding = trips.where("fines > 0").select(
        F.lit("speed").alias("kind"),
        *TRIP_KEY,
        F.col("first_fine").alias("start_time"),
        F.col("last_fine").alias("end_time"),
        "fines",
        F.col("top_speed").cast("double").alias("speed"),
    )
    average = avg_speed_fines(reports, gap=gap).select(
        F.lit("average").alias("kind"),
        *TRIP_KEY,
        "start_time",
        "end_time",
        F.lit(1).cast("long").alias("fines"),
        F.col("avg_speed").alias("speed"),
    )
    shared = shared_transponder_ids(reports).select("vehicle_id", F.lit("held").alias("status"))
    notices = speeding.unionByName(average).join(shared, "vehicle_id", "left")
    return notices.select(*speeding.columns, F.coalesce("status", F.lit("issued")).alias("status"))


# Reference SQL over position_reports, by plain windows and range joins.
ENTRY_EXIT_FLOWS_SQL = """
WITH ramps AS (
  SELECT *, LAG(lane) OVER w AS lane_before, LAG(segment) OVER w AS segment_before, LAG(time) OVER w AS time_before
  FROM position_reports WHERE lane IN (0, 4)
  WINDOW w AS (PARTITION BY vehicle_id, highway_id, direction ORDER BY time, lane, position, segment)
)
SELECT highway_id, direction, segment_before AS entry_segment, segment AS exit_segment, COUNT(*) AS trips,
       COUNT(DISTINCT vehicle_id) AS vehicles, AVG(time - time_before) AS mean_duration
FROM ramps WHERE lane = 4 AND lane_before = 0
GROUP BY ALL
"""

ACCIDENT_IMPACT_SQL = f"""
SELECT e.vehicle_id, e.direction, e.position, e.start_time, e.end_time, e.highway_id, e.segment,
       COUNT(r.time) FILTER (WHERE r.time < e.start_time) AS reports_before,
       COUNT(r.time) FILTER (WHERE r.time >= e.start_time) AS reports_during,
       AVG(r.speed) FILTER (WHERE r.time < e.start_time) AS mean_speed_before,
       AVG(r.speed) FILTER (WHERE r.time >= e.start_time) AS mean_speed_during
FROM ({ACCIDENT_EPISODES_SQL}) e
LEFT JOIN position_reports r
  ON r.highway_id = e.highway_id AND r.direction = e.direction AND r.segment = e.segment
  AND r.vehicle_id <> e.vehicle_id AND r.speed >= 0 AND r.time BETWEEN e.start_time - 900 AND e.end_time
GROUP BY ALL
"""

PENALTY_NOTICES_SQL = f"""
WITH marked AS (
  SELECT *, CASE WHEN time - LAG(time) OVER (PARTITION BY vehicle_id, highway_id, direction
                                             ORDER BY time) <= 31 THEN 0 ELSE 1 END AS opens
  FROM position_reports
), numbered AS (
  SELECT *, SUM(opens) OVER (PARTITION BY vehicle_id, highway_id, direction ORDER BY time
                             ROWS UNBOUNDED PRECEDING) AS trip
  FROM marked
), notices AS (
  SELECT 'speed' AS kind, vehicle_id, highway_id, direction, MIN(time) AS start_time, MAX(time) AS end_time,
         COUNT(*) AS fines, CAST(MAX(speed) AS DOUBLE) AS speed
  FROM numbered WHERE speed > 90 GROUP BY vehicle_id, highway_id, direction, trip
  UNION ALL
  SELECT 'average', vehicle_id, highway_id, direction, start_time, end_time, 1, avg_speed FROM ({AVG_SPEED_FINES_SQL}) a
)
SELECT *, CASE WHEN vehicle_id IN (SELECT vehicle_id FROM ({SHARED_TRANSPONDER_IDS_SQL}) s)
               THEN 'held' ELSE 'issued' END AS status
FROM notices
"""
