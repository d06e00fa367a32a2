"""Reports built on the detectors: hotspots, rankings, traffic statistics.

Grouped counts of distinct values are formed in two explicit aggregation
steps (first per group and value, then per group). Each step is a hash
aggregate with a map-side partial, so a group dominated by one vehicle id,
such as the shared placeholder transponder, is reduced before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.expressions import minute_of
from roadlens.operators.sessions import Measure, count_rows, maximum, sessionize
from roadlens.schema import STOPPED_SPAN

SEGMENT_KEY = ["highway_id", "direction", "segment"]


def speeding_hotspots(fines: DataFrame) -> DataFrame:
    """Per highway, direction and segment: fines, distinct vehicles, max and mean fined speed."""
    per_vehicle = fines.groupBy(*SEGMENT_KEY, "vehicle_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("speed").alias("max_speed"),
        F.sum(F.col("speed").cast("long")).alias("speed_sum"),
    )
    return per_vehicle.groupBy(*SEGMENT_KEY).agg(
        F.sum("n").alias("fines"),
        F.count(F.lit(1)).alias("vehicles"),
        F.max("max_speed").alias("max_speed"),
        (F.sum("speed_sum").cast("double") / F.sum("n")).alias("mean_speed"),
    )


def accident_hotspots(alerts: DataFrame) -> DataFrame:
    """Per highway, direction and segment of the first stopped report: alert statistics."""
    return alerts.groupBy(*SEGMENT_KEY).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("vehicle_id").alias("vehicles"),
        F.countDistinct("position").alias("positions"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
    )


def top_speeders(fines: DataFrame, *, top: int = 10) -> DataFrame:
    """The ``top`` vehicles with the most speed fines, ties broken by the smaller id.

    Spark keeps the best ``top`` rows per partition and merges them, so no
    task sees more than its own partition and ``top`` rows per other one.
    """
    per_vehicle = fines.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("fines"), F.max("speed").alias("max_speed")
    )
    best = per_vehicle.orderBy(F.desc("fines"), F.asc("vehicle_id")).limit(top)
    ranked = best.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc("fines"), F.asc("vehicle_id"))).cast("int"),
    )
    return ranked.select("rank", "vehicle_id", "fines", "max_speed")


def fines_per_vehicle(
    speed_fines: DataFrame, avg_speed_fines: DataFrame, accidents: DataFrame
) -> DataFrame:
    """Per vehicle with any result: counts of each kind and the largest fined speed."""
    zero = F.lit(0).cast("long")
    parts = [
        speed_fines.groupBy("vehicle_id").agg(
            F.count(F.lit(1)).alias("speed_fines"),
            zero.alias("avg_speed_fines"),
            zero.alias("accident_alerts"),
            F.max("speed").alias("max_fined_speed"),
        ),
        avg_speed_fines.groupBy("vehicle_id").agg(
            zero.alias("speed_fines"),
            F.count(F.lit(1)).alias("avg_speed_fines"),
            zero.alias("accident_alerts"),
            F.lit(None).cast("int").alias("max_fined_speed"),
        ),
        accidents.groupBy("vehicle_id").agg(
            zero.alias("speed_fines"),
            zero.alias("avg_speed_fines"),
            F.count(F.lit(1)).alias("accident_alerts"),
            F.lit(None).cast("int").alias("max_fined_speed"),
        ),
    ]
    combined = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return combined.groupBy("vehicle_id").agg(
        F.sum("speed_fines").alias("speed_fines"),
        F.sum("avg_speed_fines").alias("avg_speed_fines"),
        F.sum("accident_alerts").alias("accident_alerts"),
        F.max("max_fined_speed").alias("max_fined_speed"),
    )


def segment_traffic_stats(reports: DataFrame) -> DataFrame:
    """Per highway, direction, segment and minute: reports, vehicles, mean speed, stopped vehicles.

    Speeds that are NULL or negative (a transponder fault) are left out of
    the mean.
    """
    valid = F.when(F.col("speed") >= 0, F.col("speed").cast("long"))
    per_vehicle = reports.groupBy(
        *SEGMENT_KEY, minute_of(F.col("time")).alias("minute"), "vehicle_id"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(valid).alias("speed_sum"),
        F.count(valid).alias("speed_n"),
        F.max(F.when(F.col("speed") == 0, F.lit(1)).otherwise(F.lit(0))).alias("stopped"),
    )
    return per_vehicle.groupBy(*SEGMENT_KEY, "minute").agg(
        F.sum("n").alias("reports"),
        F.count(F.lit(1)).alias("vehicles"),
        (F.sum("speed_sum").cast("double") / F.sum("speed_n")).alias("mean_speed"),
        F.sum("stopped").cast("long").alias("stopped_vehicles"),
    )


def lane_traffic_stats(reports: DataFrame) -> DataFrame:
    """Per highway, direction, segment, lane and minute: reports, vehicles and mean speed.

    Reports without a lane form rows of their own; speeds that are NULL or
    negative are left out of the mean.
    """
    key = [*SEGMENT_KEY, "lane", "minute"]
    valid = F.when(F.col("speed") >= 0, F.col("speed").cast("long"))
    per_vehicle = (
        reports.withColumn("minute", minute_of(F.col("time")))
        .groupBy(*key, "vehicle_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(valid).alias("speed_sum"), F.count(valid).alias("speed_n"))
    )
    return per_vehicle.groupBy(*key).agg(
        F.sum("n").alias("reports"),
        F.count(F.lit(1)).alias("vehicles"),
        (F.sum("speed_sum").cast("double") / F.sum("speed_n")).alias("mean_speed"),
    )


def approx_distinct_vehicles(reports: DataFrame, *, lg_config_k: int = 14) -> DataFrame:
    """Per highway, direction and segment: exact report count and estimated distinct vehicles.

    The estimate comes from mergeable HyperLogLog sketches (exact while a
    group holds few vehicles; about 0.8 % relative error at the default size)
    and is capped by the report count.
    """
    grouped = reports.groupBy(*SEGMENT_KEY).agg(
        F.count(F.lit(1)).alias("reports"),
        F.hll_sketch_agg("vehicle_id", lg_config_k).alias("sketch"),
    )
    return grouped.select(
        *SEGMENT_KEY,
        "reports",
        F.least(F.hll_sketch_estimate("sketch"), F.col("reports")).alias("vehicles_estimate"),
    )


def approx_speed_quantiles(reports: DataFrame, *, accuracy: int = 10000) -> DataFrame:
    """Per highway, direction and segment: count, median and 95th percentile of valid speeds.

    Uses Spark's mergeable quantile summaries; every returned value is one of
    the speeds, with rank error at most ``1 / accuracy`` of the count.
    """
    valid = reports.where(F.col("speed") >= 0)
    grouped = valid.groupBy(*SEGMENT_KEY).agg(
        F.count(F.lit(1)).alias("speeds"),
        F.percentile_approx("speed", [0.5, 0.95], accuracy).alias("q"),
    )
    return grouped.select(
        *SEGMENT_KEY,
        "speeds",
        F.col("q")[0].cast("int").alias("median_speed"),
        F.col("q")[1].cast("int").alias("p95_speed"),
    )


def accident_episodes(alerts: DataFrame, *, stopped_span: int = STOPPED_SPAN) -> DataFrame:
    """Overlapping or touching alerts of one vehicle at one place merged into episodes.

    Every alert spans exactly ``stopped_span`` seconds, so two alerts sorted
    by start overlap or touch exactly when their starts differ by at most
    that span: episodes are sessions of start times with that gap, and the
    bucketed sessionization applies unchanged.
    """
    first = F.struct("start_time", "highway_id", "segment")
    episodes = sessionize(
        alerts.withColumn("_first", first),
        ["vehicle_id", "direction", "position"],
        [
            count_rows("alerts"),
            maximum("last_end", "end_time"),
            Measure("first", F.min("_first"), F.min),
        ],
        gap=stopped_span,
        time_col="start_time",
    )
    return episodes.select(
        "vehicle_id",
        "direction",
        "position",
        "start_time",
        F.col("last_end").alias("end_time"),
        F.col("alerts").cast("long").alias("alerts"),
        F.col("first.highway_id").alias("highway_id"),
        F.col("first.segment").alias("segment"),
    )


# Reference SQL over position_reports, built on the detectors' reference SQL.
def _over(sql: str) -> str:
    return "(" + sql + ")"


def _reference_sql():
    from roadlens.operators.detectors import ACCIDENTS_SQL, SPEED_FINES_SQL
    from roadlens.operators.sessions import AVG_SPEED_FINES_SQL

    speeding = f"""
SELECT highway_id, direction, segment, COUNT(*) AS fines, COUNT(DISTINCT vehicle_id) AS vehicles,
       MAX(speed) AS max_speed, AVG(speed) AS mean_speed
FROM {_over(SPEED_FINES_SQL)} f
GROUP BY highway_id, direction, segment
"""
    accident = f"""
SELECT highway_id, direction, segment, COUNT(*) AS alerts, COUNT(DISTINCT vehicle_id) AS vehicles,
       COUNT(DISTINCT position) AS positions, MIN(start_time) AS first_start,
       MAX(end_time) AS last_end
FROM {_over(ACCIDENTS_SQL)} a
GROUP BY highway_id, direction, segment
"""
    top = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY fines DESC, vehicle_id) AS INTEGER) AS rank,
       vehicle_id, fines, max_speed
FROM (SELECT vehicle_id, COUNT(*) AS fines, MAX(speed) AS max_speed
      FROM {_over(SPEED_FINES_SQL)} f GROUP BY vehicle_id) v
ORDER BY fines DESC, vehicle_id
LIMIT 10
"""
    per_vehicle = f"""
WITH s AS (SELECT vehicle_id, COUNT(*) AS n, MAX(speed) AS m FROM {_over(SPEED_FINES_SQL)} f
           GROUP BY vehicle_id),
     a AS (SELECT vehicle_id, COUNT(*) AS n FROM {_over(AVG_SPEED_FINES_SQL)} f GROUP BY vehicle_id),
     c AS (SELECT vehicle_id, COUNT(*) AS n FROM {_over(ACCIDENTS_SQL)} f GROUP BY vehicle_id),
     ids AS (SELECT vehicle_id FROM s UNION SELECT vehicle_id FROM a UNION SELECT vehicle_id FROM c)
SELECT ids.vehicle_id, COALESCE(s.n, 0) AS speed_fines, COALESCE(a.n, 0) AS avg_speed_fines,
       COALESCE(c.n, 0) AS accident_alerts, s.m AS max_fined_speed
FROM ids LEFT JOIN s USING (vehicle_id) LEFT JOIN a USING (vehicle_id) LEFT JOIN c USING (vehicle_id)
"""
    traffic = """
SELECT highway_id, direction, segment, CAST(FLOOR(time / 60) AS BIGINT) AS minute,
       COUNT(*) AS reports, COUNT(DISTINCT vehicle_id) AS vehicles,
       AVG(speed) FILTER (WHERE speed >= 0) AS mean_speed,
       COUNT(DISTINCT vehicle_id) FILTER (WHERE speed = 0) AS stopped_vehicles
FROM position_reports
GROUP BY highway_id, direction, segment, CAST(FLOOR(time / 60) AS BIGINT)
"""
    episodes = f"""
WITH a AS (SELECT * FROM {_over(ACCIDENTS_SQL)} x),
marked AS (
  SELECT *, CASE WHEN start_time <= MAX(end_time) OVER (
                   PARTITION BY vehicle_id, direction, position ORDER BY start_time, end_time
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS opens
  FROM a
), numbered AS (
  SELECT *, SUM(opens) OVER (PARTITION BY vehicle_id, direction, position
                             ORDER BY start_time, end_time ROWS UNBOUNDED PRECEDING) AS eid
  FROM marked
)
SELECT vehicle_id, direction, position, MIN(start_time) AS start_time, MAX(end_time) AS end_time,
       COUNT(*) AS alerts,
       arg_min(highway_id, (start_time, highway_id, segment)) AS highway_id,
       arg_min(segment, (start_time, highway_id, segment)) AS segment
FROM numbered
GROUP BY vehicle_id, direction, position, eid
"""
    return speeding, accident, top, per_vehicle, traffic, episodes


(
    SPEEDING_HOTSPOTS_SQL,
    ACCIDENT_HOTSPOTS_SQL,
    TOP_SPEEDERS_SQL,
    FINES_PER_VEHICLE_SQL,
    SEGMENT_TRAFFIC_STATS_SQL,
    ACCIDENT_EPISODES_SQL,
) = _reference_sql()

# Reference SQL: speed fines per highway and fifteen minutes of report time.
FINE_COUNTS_PER_QUARTER_HOUR_SQL = """
SELECT CAST(FLOOR(time / 900) * 900 AS BIGINT) AS window_start, highway_id,
       COUNT(*) AS fines, COUNT(DISTINCT vehicle_id) AS vehicles
FROM position_reports WHERE speed > 90
GROUP BY 1, 2
"""

# Reference SQL: traffic per lane, segment and minute.
LANE_TRAFFIC_STATS_SQL = """
SELECT highway_id, direction, segment, lane, CAST(FLOOR(time / 60) AS BIGINT) AS minute,
       COUNT(*) AS reports, COUNT(DISTINCT vehicle_id) AS vehicles,
       AVG(speed) FILTER (WHERE speed >= 0) AS mean_speed
FROM position_reports GROUP BY ALL
"""
