"""Average-speed control over configured enforcement zones.

A zone is a stretch ``first_segment .. last_segment`` of one highway, in one
direction or (NULL) both, with its own average-speed limit. Zones may overlap
and are independent: one report can count in several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.expressions import average_speed
from roadlens.operators.joins import broadcast_if_small
from roadlens.operators.sessions import (
    TRIP_KEY,
    count_rows,
    distinct_values,
    maximum,
    minimum,
    sessionize,
)
from roadlens.schema import SESSION_GAP

ZONE_KEY = ["zone_id", *TRIP_KEY]


def zone_rows(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Each report once per zone it falls in, tagged with the zone's id, size and limit.

    Zones are expanded to one row per ``(highway_id, segment)`` they cover,
    so the join is an equality on both; the zone table is broadcast when its
    size allows, otherwise Spark shuffles both sides on that pair.
    """
    cover = zones.select(
        "zone_id",
        "highway_id",
        F.col("direction").alias("zone_direction"),
        (F.col("last_segment") - F.col("first_segment") + 1).alias("zone_segments"),
        "avg_speed_limit",
        F.explode(F.sequence("first_segment", "last_segment")).alias("segment"),
    )
    cover = broadcast_if_small(cover)
    joined = reports.select(*TRIP_KEY, "time", "segment", "position").join(
        cover, ["highway_id", "segment"]
    )
    return joined.where(
        F.col("zone_direction").isNull() | (F.col("zone_direction") == F.col("direction"))
    ).drop("zone_direction")


def zone_passes(reports: DataFrame, zones: DataFrame, *, gap: int = SESSION_GAP) -> DataFrame:
    """Complete passes of every zone: sessions covering all of its segments.

    Columns: zone_id, vehicle_id, highway_id, direction, start_time,
    end_time, metres, avg_speed, avg_speed_limit.
    """
    rows = zone_rows(reports, zones)
    sessions = sessionize(
        rows,
        ZONE_KEY,
        [
            count_rows("reports"),
            distinct_values("segment_set", "segment"),
            minimum("min_position", "position"),
            maximum("max_position", "position"),
            maximum("zone_segments", "zone_segments"),
            maximum("avg_speed_limit", "avg_speed_limit"),
        ],
        gap=gap,
    )
    needed = F.col("zone_segments")
    passes = sessions.where((F.col("reports") >= needed) & (F.size("segment_set") >= needed))
    metres = F.col("max_position").cast("long") - F.col("min_position").cast("long")
    return passes.select(
        *ZONE_KEY,
        "start_time",
        "end_time",
        metres.alias("metres"),
        average_speed(metres, F.col("start_time"), F.col("end_time")).alias("avg_speed"),
        "avg_speed_limit",
    )


def zone_avg_speed_fines(reports: DataFrame, zones: DataFrame, *, gap: int = SESSION_GAP) -> DataFrame:
    """Average-speed fines of every zone, each against its own limit."""
    passes = zone_passes(reports, zones, gap=gap)
    return passes.where(F.col("avg_speed") > F.col("avg_speed_limit")).select(
        "zone_id", "start_time", "end_time", "vehicle_id", "highway_id", "direction", "avg_speed"
    )


def zone_pass_stats(reports: DataFrame, zones: DataFrame, *, gap: int = SESSION_GAP) -> DataFrame:
    """Per zone and hour of pass start: passes, fined passes and their mean finite speed."""
    passes = zone_passes(reports, zones, gap=gap)
    finite = F.when(~F.isnan("avg_speed") & (F.abs("avg_speed") < F.lit(float("inf"))), F.col("avg_speed"))
    return passes.groupBy(
        "zone_id", F.floor(F.col("start_time") / F.lit(3600)).cast("long").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("passes"),
        F.count(F.when(F.col("avg_speed") > F.col("avg_speed_limit"), F.lit(1))).alias("fined"),
        F.avg(finite).alias("mean_avg_speed"),
    )


# Reference SQL over position_reports and enforcement_zones.
ZONE_PASSES_BY_ZONE_SQL = """
WITH rows AS (
  SELECT z.zone_id, r.vehicle_id, r.highway_id, r.direction, r.time, r.segment, r.position,
         z.last_segment - z.first_segment + 1 AS n, z.avg_speed_limit
  FROM position_reports r
  JOIN enforcement_zones z
    ON r.highway_id = z.highway_id AND r.segment BETWEEN z.first_segment AND z.last_segment
   AND (z.direction IS NULL OR z.direction = r.direction)
), marked AS (
  SELECT *, CASE WHEN time - LAG(time) OVER (PARTITION BY zone_id, vehicle_id, highway_id, direction
                                             ORDER BY time) <= 31 THEN 0 ELSE 1 END AS opens
  FROM rows
), numbered AS (
  SELECT *, SUM(opens) OVER (PARTITION BY zone_id, vehicle_id, highway_id, direction ORDER BY time
                             ROWS UNBOUNDED PRECEDING) AS sid
  FROM marked
), passes AS (
  SELECT zone_id, vehicle_id, highway_id, direction, MIN(time) AS start_time, MAX(time) AS end_time,
         CAST(MAX(position) AS BIGINT) - MIN(position) AS metres, MAX(avg_speed_limit) AS lim
  FROM numbered
  GROUP BY zone_id, vehicle_id, highway_id, direction, sid
  HAVING COUNT(*) >= MAX(n) AND COUNT(DISTINCT segment) >= MAX(n)
)
SELECT *, CASE WHEN end_time > start_time
                 THEN CAST(metres AS DOUBLE) / CAST(end_time - start_time AS DOUBLE)
                      * CAST('2.23693629' AS DOUBLE)
               WHEN metres > 0 THEN CAST('Infinity' AS DOUBLE) END AS avg_speed
FROM passes
"""

ZONE_AVG_SPEED_FINES_SQL = """
SELECT zone_id, start_time, end_time, vehicle_id, highway_id, direction, avg_speed
FROM (""" + ZONE_PASSES_BY_ZONE_SQL + """) p
WHERE avg_speed > lim
"""

ZONE_PASS_STATS_SQL = """
SELECT zone_id, CAST(FLOOR(start_time / 3600) AS BIGINT) AS hour, COUNT(*) AS passes,
       COUNT(*) FILTER (WHERE avg_speed > lim) AS fined,
       AVG(avg_speed) FILTER (WHERE isfinite(avg_speed)) AS mean_avg_speed
FROM (""" + ZONE_PASSES_BY_ZONE_SQL + """) p
GROUP BY zone_id, CAST(FLOOR(start_time / 3600) AS BIGINT)
"""
