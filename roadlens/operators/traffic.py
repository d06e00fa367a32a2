"""How traffic flowed on each road segment: before fines, and where its speed changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.detectors import speed_fines
from roadlens.schema import SPEED_LIMIT
from roadlens.workspace import stored

ROAD = ["highway_id", "direction", "segment"]
VALID = "speed >= 0"
#: Split strengths within this share of the largest one count as equal to it.
EQUAL_STRENGTH = 1e-9


def traffic_before_fines(reports: DataFrame, *, speed_limit: int = SPEED_LIMIT) -> DataFrame:
    """Each speed fine with the other vehicles that were last on its segment in an earlier minute.

    Reports are summed per vehicle and minute first. Each minute of a segment knows the
    one before it, and a minute with one vehicle only also knows the latest earlier one
    with others, so a fine finds its minute in a single pass over the segment's minutes,
    and the fined vehicle's own sums are taken off at the end. ``traffic_minute`` and
    ``traffic_speed`` are null, and ``traffic_vehicles`` is 0, where nobody came before.
    """
    minute = F.floor(F.col("time") / 60)
    own = reports.where(VALID).groupBy(*ROAD, minute.alias("minute"), "vehicle_id").agg(
        F.count("*").alias("own_n"), F.sum("speed").alias("own_sum")
    )
    own = stored(own, "vehicle-minutes")
    alone = F.when(F.count("*") == 1, F.min("vehicle_id")).alias("alone")
    minutes = own.groupBy(*ROAD, "minute").agg(
        F.count("*").alias("vehicles"), F.sum("own_n").alias("n"), F.sum("own_sum").alias("sum"), alone
    )
    by_time = Window.partitionBy(*ROAD).orderBy("minute")
    steps = minutes.select(*ROAD, "minute", "alone", F.lag("minute").over(by_time).alias("_last"), F.lag("alone").over(by_time).alias("_with"))
    changed = F.when(F.coalesce(F.col("alone") != F.col("_with"), F.lit(True)), F.col("_last"))
    known = steps.select(
        *ROAD,
        "minute",
        F.lit(1).alias("_traffic"),
        F.struct("minute", "alone", F.last(changed, ignorenulls=True).over(by_time).alias("others")).alias("at"),
    )
    fines = speed_fines(reports, speed_limit=speed_limit).withColumn("minute", minute)
    asked = fines.select(*ROAD, "minute").distinct().select("*", F.lit(0).alias("_traffic"), F.lit(None).cast(known.schema["at"].dataType).alias("at"))
    # In a minute of its own a fine comes first, so it sees earlier minutes only.
    latest = F.last("at", ignorenulls=True).over(Window.partitionBy(*ROAD).orderBy("minute", "_traffic"))
    found = known.unionByName(asked).withColumn("at", latest).where("_traffic = 0").drop("_traffic")
    before = F.when(F.col("at.alone") == F.col("vehicle_id"), F.col("at.others")).otherwise(F.col("at.minute"))
    fines = fines.join(found, [*ROAD, "minute"]).withColumn("traffic_minute", before)
    at = [*ROAD, "traffic_minute"]
    rows = fines.join(minutes.withColumnRenamed("minute", "traffic_minute").drop("alone"), at, "left").join(
        own.withColumnRenamed("minute", "traffic_minute"), [*at, "vehicle_id"], "left"
    )
    less = lambda column: F.coalesce(F.col(column), F.lit(0))
    return rows.select(
        *["time", "vehicle_id", "highway_id", "segment", "direction", "speed", "traffic_minute"],
        (less("vehicles") - F.col("own_n").isNotNull().cast("int")).alias("traffic_vehicles"),
        ((F.col("sum") - less("own_sum")) / (F.col("n") - less("own_n"))).alias("traffic_speed"),
    )


def segment_speed_changes(reports: DataFrame) -> DataFrame:
    """The moment at which each segment's speed changed most, with the speeds before and after.

    A split in time is the stronger the more the means of its two sides differ and the
    more speeds they have. All splits of a segment follow from running sums over its
    distinct times, which are at most one a second however many vehicles there are.
    """
    times = reports.where(VALID).groupBy(*ROAD, "time").agg(F.count("*").alias("n"), F.sum("speed").alias("sum"))
    earlier = Window.partitionBy(*ROAD).orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*ROAD)
    n1, n2 = F.col("speeds_before"), F.col("speeds_after")
    gap = F.col("mean_after") - F.col("mean_before")
    splits = (
        times.select(
            *ROAD,
            F.col("time").alias("change_time"),
            F.sum("n").over(earlier).alias("speeds_before"),
            F.sum("sum").over(earlier).alias("_before"),
            F.sum("n").over(whole).alias("_n"),
            F.sum("sum").over(whole).alias("_sum"),
        )
        .where("speeds_before > 0")
        .withColumn("speeds_after", F.col("_n") - n1)
        .withColumn("mean_before", F.col("_before") / n1)
        .withColumn("mean_after", (F.col("_sum") - F.col("_before")) / n2)
        .withColumn("strength", n1.cast("double") * n2 / (n1 + n2) * (gap * gap))
    )
    columns = ["change_time", "speeds_before", "speeds_after", "mean_before", "mean_after", "strength"]
    strongest = F.col("strength") >= F.max("strength").over(whole) * (1 - EQUAL_STRENGTH)
    best = splits.withColumn("_best", strongest).where("_best").groupBy(*ROAD).agg(F.min(F.struct(*columns)).alias("best"))
    return best.select(*ROAD, "best.*")


TRAFFIC_BEFORE_FINES_SQL = """
WITH seen AS (
  SELECT *, time // 60 AS minute FROM position_reports WHERE speed >= 0
), fined AS (
  SELECT DISTINCT highway_id, direction, segment, vehicle_id, time // 60 AS minute
  FROM position_reports WHERE speed > 90
), dated AS (
  SELECT f.*, MAX(s.minute) AS traffic_minute
  FROM fined f LEFT JOIN seen s
    ON s.highway_id = f.highway_id AND s.direction = f.direction AND s.segment = f.segment
   AND s.vehicle_id <> f.vehicle_id AND s.minute < f.minute
  GROUP BY ALL
), measured AS (
  SELECT d.*, COUNT(DISTINCT s.vehicle_id) AS traffic_vehicles,
         CAST(SUM(s.speed) AS DOUBLE) / COUNT(s.speed) AS traffic_speed
  FROM dated d LEFT JOIN seen s
    ON s.highway_id = d.highway_id AND s.direction = d.direction AND s.segment = d.segment
   AND s.vehicle_id <> d.vehicle_id AND s.minute = d.traffic_minute
  GROUP BY ALL
)
SELECT p.time, p.vehicle_id, p.highway_id, p.segment, p.direction, p.speed,
       m.traffic_minute, m.traffic_vehicles, m.traffic_speed
FROM position_reports p JOIN measured m
  ON m.highway_id = p.highway_id AND m.direction = p.direction AND m.segment = p.segment
 AND m.vehicle_id = p.vehicle_id AND m.minute = p.time // 60
WHERE p.speed > 90
"""

SEGMENT_SPEED_CHANGES_SQL = """
WITH times AS (
  SELECT highway_id, direction, segment, time, COUNT(*) AS n, SUM(speed) AS total
  FROM position_reports WHERE speed >= 0 GROUP BY ALL
), sides AS (
  SELECT a.highway_id, a.direction, a.segment, a.time AS change_time,
         CAST(SUM(b.n) FILTER (b.time < a.time) AS BIGINT) AS speeds_before,
         CAST(SUM(b.n) FILTER (b.time >= a.time) AS BIGINT) AS speeds_after,
         CAST(SUM(b.total) FILTER (b.time < a.time) AS DOUBLE) AS sum_before,
         CAST(SUM(b.total) FILTER (b.time >= a.time) AS DOUBLE) AS sum_after
  FROM times a JOIN times b USING (highway_id, direction, segment) GROUP BY ALL
), splits AS (
  SELECT highway_id, direction, segment, change_time, speeds_before, speeds_after,
         sum_before / speeds_before AS mean_before, sum_after / speeds_after AS mean_after
  FROM sides WHERE speeds_before > 0
), rated AS (
  SELECT *, CAST(speeds_before AS DOUBLE) * speeds_after / (speeds_before + speeds_after)
            * ((mean_after - mean_before) * (mean_after - mean_before)) AS strength
  FROM splits
), best AS (
  SELECT * FROM rated
  QUALIFY strength >= MAX(strength) OVER (PARTITION BY highway_id, direction, segment) * (1 - 1e-9)
)
SELECT * FROM best
QUALIFY ROW_NUMBER() OVER (PARTITION BY highway_id, direction, segment ORDER BY change_time) = 1
"""
