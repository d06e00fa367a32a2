"""Incremental maintenance of result tables, one hour of received reports at a time.

Batches are the UTC hours of ``received_at``, processed oldest first. Every
batch writes new versions of its tables under ``<folder>/v=<batch hour>``,
computed only from the batch's reports and the previous version, and a
ledger row records the batch as done. Rerunning a batch recomputes the same
version from the same inputs and overwrites it, so reruns never duplicate or
lose rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from roadlens import schema
from roadlens.operators import detectors
from roadlens.operators.sessions import AVG_SPEED_FINE_COLUMNS, TRIP_KEY, fines_of, merged_sets
from roadlens.sources import tables
from roadlens.workspace import run_folder

_HOUR_MICROS = 3_600_000_000


def arrival_hour(received_at) -> F.Column:
    """The UTC hour of arrival as hours since the epoch."""
    return F.floor(F.unix_micros(received_at) / F.lit(_HOUR_MICROS)).cast("long")


def arrival_hours(reports: DataFrame) -> list[int]:
    """The hours in which reports arrived, oldest first (one value per hour of the period)."""
    return sorted(r[0] for r in reports.select(arrival_hour(F.col("received_at"))).distinct().collect())


def batch_of(reports: DataFrame, hour: int) -> DataFrame:
    """Reports received during ``hour``; a range filter on received_at that Parquet can push down."""
    start = F.timestamp_micros(F.lit(hour * _HOUR_MICROS))
    end = F.timestamp_micros(F.lit((hour + 1) * _HOUR_MICROS))
    return reports.where((F.col("received_at") >= start) & (F.col("received_at") < end))


def _record(spark: SparkSession, folder: str, hour: int) -> None:
    spark.range(1).select(F.lit(hour).alias("batch_hour")).write.mode("overwrite").parquet(
        f"{folder}/done/batch_hour={hour}"
    )


def done_batches(spark: SparkSession, folder: str) -> list[int]:
    try:
        rows = spark.read.parquet(f"{folder}/done").select("batch_hour").distinct().collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise
    return sorted(r[0] for r in rows)


# ---------------------------------------------------------------- speed fines

SPEED_FINE_BATCH = StructType([StructField("batch_start", TimestampType()), *schema.SPEED_FINE.fields])
SPEED_FINE_BATCH_COLUMNS = SPEED_FINE_BATCH.fieldNames()


def append_speed_fines(spark: SparkSession, reports: DataFrame, folder: str, hour: int) -> None:
    """Adds the speed fines of one hour's reports to the table, replacing that hour's earlier rows.

    Every hour has a folder of its own that is overwritten whole, so a rerun
    that finds no fines removes earlier ones.
    """
    fines = detectors.speed_fines(batch_of(reports, hour)).select(
        F.timestamp_micros(F.lit(hour * _HOUR_MICROS)).alias("batch_start"), *detectors.SPEED_FINE_COLUMNS
    )
    fines.write.mode("overwrite").parquet(f"{folder}/fines/batch_hour={hour}")
    _record(spark, folder, hour)


def speed_fines_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every speed fine of the hours done so far."""
    if not done_batches(spark, folder):
        return spark.createDataFrame([], SPEED_FINE_BATCH)
    return spark.read.schema(SPEED_FINE_BATCH).parquet(f"{folder}/fines").select(*SPEED_FINE_BATCH_COLUMNS)


def speed_fines_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed fines appended hour by hour; the last hour is run twice to show reruns replace."""
    folder = run_folder(spark, "speed_fines_incremental")
    reports = tables.position_reports(spark, tables_dir)
    hours = arrival_hours(reports)
    for hour in hours + hours[-1:]:
        append_speed_fines(spark, reports, folder, hour)
    return speed_fines_table(spark, folder)


# ---------------------------------------------------------------- average-speed fines

SESSION_COLUMNS = [*TRIP_KEY, "start_time", "end_time", "reports", "segments", "min_position", "max_position"]


def _zone_items(rows: DataFrame, gap: int) -> DataFrame:
    """New zone reports summarised per key and bucket of ``gap + 1`` seconds (never split by a gap)."""
    return rows.groupBy(*TRIP_KEY, F.floor(F.col("time") / F.lit(gap + 1)).alias("_bucket")).agg(
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        F.count(F.lit(1)).alias("reports"),
        F.collect_set("segment").alias("segments"),
        F.min("position").alias("min_position"),
        F.max("position").alias("max_position"),
    ).drop("_bucket")


def merge_sessions(sessions: DataFrame, items: DataFrame, gap: int) -> DataFrame:
    """Sessions of the keys in ``items`` after adding them; other keys' sessions unchanged.

    Items and the touched keys' sessions are intervals; sorted by start, an
    interval opens a session when it starts more than ``gap`` after the
    latest end before it. A key holds at most one interval per ``gap + 1``
    seconds of the period, so the window per key stays small.
    """
    keys = items.select(*TRIP_KEY).distinct()
    touched = sessions.join(keys, TRIP_KEY, "left_semi")
    untouched = sessions.join(keys, TRIP_KEY, "left_anti")
    pieces = touched.unionByName(items)
    order = Window.partitionBy(*TRIP_KEY).orderBy("start_time", "end_time")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.when(F.col("start_time") - F.max("end_time").over(before) <= F.lit(gap), F.lit(0)).otherwise(F.lit(1))
    numbered = pieces.withColumn("_opens", opens).withColumn(
        "_sid", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    merged = numbered.groupBy(*TRIP_KEY, "_sid").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("reports").alias("reports"),
        merged_sets("segments").alias("segments"),
        F.min("min_position").alias("min_position"),
        F.max("max_position").alias("max_position"),
    ).select(*SESSION_COLUMNS)
    return untouched.select(*SESSION_COLUMNS).unionByName(merged)


def merge_avg_speed_fines(
    spark: SparkSession,
    reports: DataFrame,
    folder: str,
    hour: int,
    previous: int | None,
    *,
    first_segment: int = schema.FIRST_SEGMENT,
    last_segment: int = schema.LAST_SEGMENT,
    avg_speed_limit: int = schema.AVG_SPEED_LIMIT,
    gap: int = schema.SESSION_GAP,
) -> None:
    """Merges one hour of reports into the session table and the fines table.

    Only keys with new zone reports are recomputed: their fines are replaced
    by the fines of their merged sessions (a late report can extend, join or
    disqualify a session), and every other fine is carried over unchanged.
    """
    n = last_segment - first_segment + 1
    zone = batch_of(reports, hour).where(F.col("segment").between(first_segment, last_segment))
    items = _zone_items(zone, gap)
    if previous is None:
        old_sessions = spark.createDataFrame([], items.schema)
        old_fines = spark.createDataFrame([], schema.AVG_SPEED_FINE)
    else:
        old_sessions = spark.read.schema(items.schema).parquet(f"{folder}/v={previous}/sessions")
        old_fines = spark.read.parquet(f"{folder}/v={previous}/fines")
    sessions = merge_sessions(old_sessions, items, gap)
    keys = items.select(*TRIP_KEY).distinct()
    touched = sessions.join(keys, TRIP_KEY, "left_semi")
    fines = old_fines.join(keys, TRIP_KEY, "left_anti").select(*AVG_SPEED_FINE_COLUMNS).unionByName(
        fines_of(touched, n, avg_speed_limit)
    )
    sessions.write.mode("overwrite").parquet(f"{folder}/v={hour}/sessions")
    fines.write.mode("overwrite").parquet(f"{folder}/v={hour}/fines")
    _record(spark, folder, hour)


def avg_speed_fines_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average-speed fines kept current hour by hour; the last hour is run twice to show reruns are idempotent."""
    folder = run_folder(spark, "avg_speed_fines_incremental")
    reports = tables.position_reports(spark, tables_dir)
    hours = arrival_hours(reports)
    previous = None
    for hour in hours:
        merge_avg_speed_fines(spark, reports, folder, hour, previous)
        previous = hour
    if hours:
        merge_avg_speed_fines(spark, reports, folder, hours[-1], hours[-2] if len(hours) > 1 else None)
        return spark.read.parquet(f"{folder}/v={hours[-1]}/fines").select(*AVG_SPEED_FINE_COLUMNS)
    return spark.createDataFrame([], schema.AVG_SPEED_FINE)


# Reference SQL over position_reports: every speed fine tagged with the start
# of the UTC hour in which its report arrived.
SPEED_FINES_INCREMENTAL_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS batch_start,
       time, vehicle_id, highway_id, segment, direction, speed
FROM position_reports WHERE speed > 90
"""
