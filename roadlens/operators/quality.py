"""Data-quality checks on decoded position reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.schema import REPORT_COLUMNS, SEGMENT_LENGTH


def dedupe_reports(reports: DataFrame) -> DataFrame:
    """One row per distinct report with the number of copies received.

    Copies are equal in every column; grouping treats NULLs as equal. The
    aggregate is partial on the map side, so even a report retransmitted a
    very large number of times reaches the shuffle once per task.
    """
    return reports.groupBy(*REPORT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def validate_reports(reports: DataFrame, *, segment_length: int = SEGMENT_LENGTH) -> DataFrame:
    """One row per report and failed check, with the report unchanged and the check's name.

    Checks: ``null_speed``, ``negative_speed`` and ``segment_mismatch`` (the
    segment differs from ``floor(position / segment_length)``). A NULL lane is
    not a failure. This is a narrow transformation: no shuffle.
    """
    nominal = F.floor(F.col("position") / F.lit(segment_length))
    checks = F.array(
        F.when(F.col("speed").isNull(), F.lit("null_speed")),
        F.when(F.col("speed") < 0, F.lit("negative_speed")),
        F.when(F.col("segment") != nominal, F.lit("segment_mismatch")),
    )
    return reports.select(
        *REPORT_COLUMNS, F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("reason")
    )


def shared_transponder_ids(reports: DataFrame) -> DataFrame:
    """Vehicle ids that report from two different places at one time.

    A place is ``(highway_id, direction, position)``. Distinct places per
    ``(vehicle_id, time)`` are counted after a first aggregate per place, and
    the per-vehicle totals after a second one, so the placeholder id's rows
    are spread over all its report times before they are combined.
    """
    per_place = reports.groupBy("vehicle_id", "time", "highway_id", "direction", "position").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_time = per_place.groupBy("vehicle_id", "time").agg(
        F.count(F.lit(1)).alias("places"), F.sum("n").alias("n")
    )
    per_vehicle = per_time.groupBy("vehicle_id").agg(
        F.sum("n").alias("reports"),
        F.count(F.when(F.col("places") >= 2, F.lit(1))).alias("conflicting_times"),
    )
    highways = (
        per_place.select("vehicle_id", "highway_id")
        .distinct()
        .groupBy("vehicle_id")
        .agg(F.count(F.lit(1)).alias("highways"))
    )
    flagged = per_vehicle.where(F.col("conflicting_times") > 0)
    return flagged.join(highways, "vehicle_id").select(
        "vehicle_id", "reports", "conflicting_times", "highways"
    )


# Reference SQL over position_reports.
DEDUPE_REPORTS_SQL = """
SELECT time, vehicle_id, speed, highway_id, lane, direction, segment, position, received_at,
       COUNT(*) AS copies
FROM position_reports
GROUP BY ALL
"""

VALIDATE_REPORTS_SQL = """
SELECT time, vehicle_id, speed, highway_id, lane, direction, segment, position, received_at,
       'null_speed' AS reason
FROM position_reports WHERE speed IS NULL
UNION ALL
SELECT time, vehicle_id, speed, highway_id, lane, direction, segment, position, received_at,
       'negative_speed' FROM position_reports WHERE speed < 0
UNION ALL
SELECT time, vehicle_id, speed, highway_id, lane, direction, segment, position, received_at,
       'segment_mismatch' FROM position_reports WHERE segment <> FLOOR(position / 5280)
"""

SHARED_TRANSPONDER_IDS_SQL = """
WITH per_time AS (
  SELECT vehicle_id, time, COUNT(DISTINCT (highway_id, direction, position)) AS places
  FROM position_reports GROUP BY vehicle_id, time
), conflicts AS (
  SELECT vehicle_id, COUNT(*) AS conflicting_times FROM per_time WHERE places >= 2
  GROUP BY vehicle_id
)
SELECT r.vehicle_id, COUNT(*) AS reports, MAX(c.conflicting_times) AS conflicting_times,
       COUNT(DISTINCT r.highway_id) AS highways
FROM position_reports r JOIN conflicts c ON r.vehicle_id = c.vehicle_id
GROUP BY r.vehicle_id
"""

STREAM_DEDUPE_REPORTS_SQL = """
SELECT DISTINCT time, vehicle_id, speed, highway_id, lane, direction, segment, position, received_at
FROM position_reports
"""
