"""The detectors as micro-batch steps over a stream of position reports.

Arrival order is ``received_at, time, highway_id, segment``. Each step takes
one micro-batch (rows that arrived after every row of earlier batches) and
what it remembers of the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from roadlens import schema
from roadlens.operators import detectors
from roadlens.operators.sessions import TRIP_KEY, fines_of, merged_sets
from roadlens.streaming.runner import Done, State, Step
from roadlens.workspace import stored

ARRIVAL = ["received_at", "time", "highway_id", "segment"]

# ---------------------------------------------------------------- speed fines


def speed_fines_step(speed_limit: int = schema.SPEED_LIMIT) -> Step:
    """Speed fines need no state: each report is judged alone."""

    def run(batch: DataFrame, state: State, spark: SparkSession) -> Done:
        return Done({schema.SPEED_FINES_RESULT: detectors.speed_fines(batch, speed_limit=speed_limit)})

    return Step(schema.SPEED_FINES_RESULT, None, run, needs=F.col("speed") > F.lit(speed_limit))


# ---------------------------------------------------------------- accidents

#: Parts that stopping places are dealt into by their key, so that a batch reads only those it has reports of.
PARTS = 256
_STOP = StructType([StructField("time", LongType()), StructField("highway_id", IntegerType()), StructField("segment", IntegerType())])
STOPPED_STATE = StructType(
    [
        StructField("part", IntegerType()),
        StructField("vehicle_id", LongType()),
        StructField("direction", IntegerType()),
        StructField("position", IntegerType()),
        StructField("stops", ArrayType(_STOP)),
    ]
)


def accidents_step(
    stopped_reports: int = schema.STOPPED_REPORTS, stopped_span: int = schema.STOPPED_SPAN
) -> Step:
    """Accident alerts judged in arrival order, however late a report comes.

    The state holds, per stopping place, its last ``stopped_reports - 1``
    stopped reports, the oldest first. A batch's stopped reports are appended
    after them and every run of ``stopped_reports`` ending in a new report is
    tested with a window function, so the work is a shuffle on the place key,
    not a Python loop. Only places that the batch has reports of are written
    anew, and only parts of the state that hold such places are read.
    """
    back = stopped_reports - 1
    key = ["part", *detectors.PLACE_KEY]
    stop = [f.name for f in _STOP.fields]

    def run(batch: DataFrame, state: State, spark: SparkSession) -> Done:
        part = F.pmod(F.hash(*detectors.PLACE_KEY), F.lit(PARTS)).alias("part")
        new = batch.where(F.col("speed") == 0).select(
            part, *detectors.PLACE_KEY, F.lit(1).alias("_new"), F.struct(F.lit(0).alias("seq"), *ARRIVAL).alias("_order"), *stop
        )
        wanted = None
        if not state.whole:
            # At most one row for each part.
            wanted = F.col("part").isin([r.part for r in new.select("part").distinct().collect()])
        old = state.latest(key, wanted).select(*key, F.posexplode("stops").alias("seq", "stop"))
        old = old.select(
            *key,
            F.lit(0).alias("_new"),
            F.struct("seq", *[F.lit(None).cast(batch.schema[c].dataType).alias(c) for c in ARRIVAL]).alias("_order"),
            "stop.*",
        )
        rows = old.unionByName(new)
        first = F.lag(F.struct(*stop), back).over(Window.partitionBy(*key).orderBy("_new", "_order"))
        rank = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("_new"), F.desc("_order")))
        marked = stored(rows.withColumn("_first", first).withColumn("_rank", rank), "stops")
        alerts = marked.where(
            (F.col("_new") == 1) & (F.col("time") - F.col("_first.time") == F.lit(stopped_span))
        ).select(
            F.col("_first.time").alias("start_time"),
            F.col("time").alias("end_time"),
            "vehicle_id",
            F.col("_first.highway_id").alias("highway_id"),
            F.col("_first.segment").alias("segment"),
            "direction",
            "position",
        )
        last = F.array_sort(F.collect_list(F.struct((-F.col("_rank")).alias("seq"), F.struct(*stop).alias("stop"))))
        places = marked.where(F.col("_rank") <= back).groupBy(*key).agg(
            F.transform(last, lambda x: x["stop"]).alias("stops"), F.max("_new").alias("_new")
        )
        changed = places if state.whole else places.where("_new = 1")
        return Done({schema.ACCIDENTS_RESULT: alerts}, changed.drop("_new"))

    return Step(schema.ACCIDENTS_RESULT, STOPPED_STATE, run, needs=F.col("speed") == 0)


# ---------------------------------------------------------------- average-speed fines

SESSION_STATE = StructType(
    [
        StructField("vehicle_id", LongType()),
        StructField("highway_id", IntegerType()),
        StructField("direction", IntegerType()),
        StructField("start_time", LongType()),
        StructField("end_time", LongType()),
        StructField("reports", LongType()),
        StructField("segments", ArrayType(IntegerType())),
        StructField("min_position", IntegerType()),
        StructField("max_position", IntegerType()),
        StructField("frontier", LongType()),
    ]
)

NO_FRONTIER = -(2**62)
LATE_ZONE_ROWS = "late_zone_rows"
COPIES = "_copies"


def arrival_items(zone_rows: DataFrame, partitions: int) -> DataFrame:
    """Zone rows as items in chunks of arrival order: columns ``_copies`` and ``_chunk``.

    Exact copies of a report arrive tied and behave alike, so they become one
    item with a count first (a map-side partial aggregate), however many
    there are. Items are then range-partitioned on the arrival order; each
    partition is a chunk, a contiguous and sample-balanced range of it, so
    neither a busy vehicle nor a burst of arrivals at one instant lands in
    one task. The chunk numbers are stored so that every later use
    sees the same ones.
    """
    items = zone_rows.groupBy(*zone_rows.columns).agg(F.count(F.lit(1)).alias(COPIES))
    ranged = items.repartitionByRange(partitions, *ARRIVAL)
    return stored(ranged.withColumn("_chunk", F.spark_partition_id().cast("long")), "arrivals")


def with_frontier(items: DataFrame, previous: int) -> tuple[DataFrame, int]:
    """Adds ``frontier``: the largest time among items that arrived before each item.

    ``previous`` is the frontier left by earlier batches. Also returns the
    frontier after the batch. The frontier is a prefix maximum in arrival
    order, computed per chunk: within a chunk a window over its own items,
    across chunks a carry from the chunks before it, taken from a window over
    one summary row per chunk.
    """
    chunk_max = items.groupBy("_chunk").agg(F.max("time").alias("_chunk_max")).persist()
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.select(
        "_chunk", F.coalesce(F.max("_chunk_max").over(earlier), F.lit(NO_FRONTIER)).alias("_carry")
    )
    in_chunk = Window.partitionBy("_chunk").orderBy(*ARRIVAL).rowsBetween(Window.unboundedPreceding, -1)
    frontier = F.greatest(
        F.lit(previous).cast("long"), F.col("_carry"), F.coalesce(F.max("time").over(in_chunk), F.lit(NO_FRONTIER))
    )
    latest = chunk_max.agg(F.max("_chunk_max")).first()[0]
    chunk_max.unpersist()
    after = previous if latest is None else max(previous, int(latest))
    return items.join(F.broadcast(carry), "_chunk").withColumn("frontier", frontier).drop("_carry"), after


def expand_copies(items: DataFrame, columns: list[str], *, emit_chunk: int = 1_000_000) -> DataFrame:
    """One row per copy again, emitted in chunks of at most ``emit_chunk`` rows per item."""
    last_chunk = F.floor((F.col(COPIES) - 1) / F.lit(emit_chunk))
    chunked = items.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk))).withColumn(
        "_n", F.least(F.lit(emit_chunk).cast("long"), F.col(COPIES) - F.col("_part") * F.lit(emit_chunk))
    )
    return chunked.select(*columns, F.explode(F.array_repeat(F.lit(0), F.col("_n").cast("int"))).alias("_copy")).drop(
        "_copy"
    )


def scan_sessions(
    timely: DataFrame, open_before: DataFrame, frontier_end: int, gap: int
) -> DataFrame:
    """Advances every key's sessions over the batch's timely rows; adds flags ``closed`` and ``changed``.

    A key never has two sessions open at a batch boundary: a second one
    starts only with a row more than ``gap`` after the first's latest time,
    and the frontier then passes the first by ``gap``. So the only open
    session is the one holding the key's largest time so far, P, and in
    arrival order a row

    * joins it when P + gap > the row's frontier and the row's time <= P + gap
      (a row that is not late is never more than ``gap`` before its start),
    * and otherwise starts a new session: either the frontier has closed the
      old one, or the row lies beyond it and the next arrival closes it.

    So sessions are runs of rows between starts, and P and the run numbers
    are prefix scans. Rows come split into chunks of arrival order (``_chunk``
    from ``arrival_items``), so a key with very many rows, such as the shared
    placeholder id, is spread over all chunks; an item with ``_copies`` counts
    as that many reports. Each
    chunk scans its own rows with a carry from the chunks before it; the
    carries come from windows over per-chunk summaries, at most one per chunk
    and key. The open session from the previous batch enters as run 0; runs
    are aggregated per key and run with map-side partials. Every run but a
    key's last is closed; the last one is closed once the frontier at the end
    of the batch has passed it by ``gap``.
    """
    key = TRIP_KEY
    seeds = open_before.groupBy(*key).agg(F.max("end_time").alias("_seed"))
    rows = timely
    chunks = Window.partitionBy(*key).orderBy("_chunk")
    earlier_chunks = chunks.rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        rows.groupBy(*key, "_chunk")
        .agg(F.max("time").alias("_chunk_max"))
        .join(seeds, key, "left")
        .withColumn("_carry", F.greatest(F.col("_seed"), F.max("_chunk_max").over(earlier_chunks)))
        .select(*key, "_chunk", "_carry")
    )
    in_chunk = Window.partitionBy(*key, "_chunk").orderBy(*ARRIVAL)
    before = F.greatest(
        F.col("_carry"), F.max("time").over(in_chunk.rowsBetween(Window.unboundedPreceding, -1))
    )
    scanned = rows.join(carry, [*key, "_chunk"]).withColumn("_before", before)
    joins = (
        F.col("_before").isNotNull()
        & (F.col("_before") + F.lit(gap) > F.col("frontier"))
        & (F.col("time") <= F.col("_before") + F.lit(gap))
    )
    scanned = scanned.withColumn("_start", (~joins).cast("int"))
    starts_before = (
        scanned.groupBy(*key, "_chunk")
        .agg(F.sum("_start").alias("_chunk_starts"))
        .withColumn("_runs_before", F.coalesce(F.sum("_chunk_starts").over(earlier_chunks), F.lit(0)))
        .select(*key, "_chunk", "_runs_before")
    )
    run = F.col("_runs_before") + F.sum("_start").over(
        in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    items = scanned.join(starts_before, [*key, "_chunk"]).select(
        *key,
        run.alias("_run"),
        F.col("time").alias("start_time"),
        F.col("time").alias("end_time"),
        (F.col(COPIES) if COPIES in timely.columns else F.lit(1)).cast("long").alias("reports"),
        F.array(F.col("segment").cast("int")).alias("segments"),
        F.col("position").alias("min_position"),
        F.col("position").alias("max_position"),
        F.lit(True).alias("_new"),
    )
    carried = open_before.select(
        *key, F.lit(0).cast("long").alias("_run"), "start_time", "end_time", "reports",
        "segments", "min_position", "max_position", F.lit(False).alias("_new"),
    )
    runs = items.unionByName(carried).groupBy(*key, "_run").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("reports").alias("reports"),
        merged_sets("segments").alias("segments"),
        F.min("min_position").alias("min_position"),
        F.max("max_position").alias("max_position"),
        F.max("_new").alias("changed"),
    )
    last = F.max("_run").over(Window.partitionBy(*key))
    closed = (F.col("_run") < last) | (F.col("end_time") + F.lit(gap) <= F.lit(frontier_end))
    return runs.select(
        *[F.col(f.name) for f in SESSION_STATE.fields if f.name != "frontier"],
        F.lit(frontier_end).cast("long").alias("frontier"),
        closed.alias("closed"),
        "changed",
    )


def _zone_rows(batch: DataFrame, state: State, spark: SparkSession, in_zone: Column) -> tuple[DataFrame, int]:
    """The batch's zone rows with their frontier, and the frontier after the batch."""
    # One chunk of the arrival order per core of the cluster.
    items = arrival_items(batch.where(in_zone), spark.sparkContext.defaultParallelism)
    return with_frontier(items, NO_FRONTIER if state.number is None else state.number)


def _late_rows(rows: DataFrame, gap: int, columns: list[str]) -> DataFrame:
    return expand_copies(rows.where(F.col("time") + F.lit(gap) <= F.col("frontier")), columns)


def late_zone_rows_step(
    *,
    first_segment: int = schema.FIRST_SEGMENT,
    last_segment: int = schema.LAST_SEGMENT,
    gap: int = schema.SESSION_GAP,
) -> Step:
    """The rows that the average-speed step drops as late; its state is the frontier alone."""
    in_zone = F.col("segment").between(F.lit(first_segment), F.lit(last_segment))

    def run(batch: DataFrame, state: State, spark: SparkSession) -> Done:
        rows, frontier_end = _zone_rows(batch, state, spark, in_zone)
        return Done({LATE_ZONE_ROWS: _late_rows(rows, gap, batch.columns)}, number=frontier_end)

    return Step(LATE_ZONE_ROWS, None, run, needs=in_zone)


def open_sessions(state: State, gap: int = schema.SESSION_GAP) -> DataFrame:
    """Sessions that the frontier has not passed yet.

    A key's later state never ends earlier, so older changes are skipped where they are read.
    """
    passed = NO_FRONTIER if state.number is None else state.number
    return state.latest(TRIP_KEY, F.col("end_time") + F.lit(gap) > F.lit(passed))


def avg_speed_fines_step(
    *,
    first_segment: int = schema.FIRST_SEGMENT,
    last_segment: int = schema.LAST_SEGMENT,
    avg_speed_limit: int = schema.AVG_SPEED_LIMIT,
    gap: int = schema.SESSION_GAP,
) -> Step:
    """Average-speed fines with sessions closed by a frontier of event time.

    Zone rows are taken in arrival order. The frontier M of a row is the
    largest time among zone rows that arrived before it, over all vehicles.
    When a row arrives, every open session whose latest time + ``gap`` <= M
    closes; the row is then dropped as late if its time + ``gap`` <= M, and
    otherwise joins (and merges) every open session of its key holding a
    time within ``gap`` of it, or opens a new one. At the end of input every
    session closes. The state is the open sessions, of which a batch writes
    those it has reports of, and the frontier; the others close by it alone.

    Results: ``avgspeedfines`` and ``late_zone_rows`` (the dropped rows,
    unchanged).
    """
    n = last_segment - first_segment + 1
    in_zone = F.col("segment").between(F.lit(first_segment), F.lit(last_segment))

    def run(batch: DataFrame, state: State, spark: SparkSession) -> Done:
        rows, frontier_end = _zone_rows(batch, state, spark, in_zone)
        late = _late_rows(rows, gap, batch.columns)
        timely = rows.where(F.col("time") + F.lit(gap) > F.col("frontier")).select(
            *TRIP_KEY, *ARRIVAL[:1], "time", "segment", "position", COPIES, "_chunk", "frontier"
        )
        advanced = stored(scan_sessions(timely, open_sessions(state, gap), frontier_end, gap), "sessions")
        fines = fines_of(advanced.where("closed"), n, avg_speed_limit)
        still_open = advanced.where("not closed" if state.whole else "not closed and changed")
        results = {schema.AVG_SPEED_FINES_RESULT: fines, LATE_ZONE_ROWS: late}
        return Done(results, still_open.drop("closed", "changed"), frontier_end)

    def flush(state: State, spark: SparkSession) -> dict[str, DataFrame]:
        return {schema.AVG_SPEED_FINES_RESULT: fines_of(open_sessions(state, gap), n, avg_speed_limit)}

    return Step(schema.AVG_SPEED_FINES_RESULT, SESSION_STATE, run, flush, needs=in_zone)


# Reference SQL over position_reports for the streaming rules, in arrival
# order (received_at, time, highway_id, segment); rows tied on all four are
# interchangeable.
STREAM_ACCIDENTS_SQL = """
SELECT * FROM (
  SELECT LAG(time, 3) OVER w AS start_time, time AS end_time, vehicle_id,
         LAG(highway_id, 3) OVER w AS highway_id, LAG(segment, 3) OVER w AS segment,
         direction, position
  FROM position_reports
  WHERE speed = 0
  WINDOW w AS (PARTITION BY vehicle_id, direction, position
               ORDER BY received_at, time, highway_id, segment)
) t
WHERE end_time - start_time = 90
"""

_ZONE_FRONTIER = """
WITH zone AS (
  SELECT * FROM position_reports WHERE segment BETWEEN 52 AND 56
), framed AS (
  SELECT *, MAX(time) OVER (ORDER BY received_at, time, highway_id, segment
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
  FROM zone
)"""

STREAM_LATE_ZONE_ROWS_SQL = _ZONE_FRONTIER + """
SELECT time, vehicle_id, speed, highway_id, lane, direction, segment, position, received_at
FROM framed WHERE time + 31 <= frontier
"""

STREAM_AVG_SPEED_FINES_SQL = _ZONE_FRONTIER + """, timely AS (
  SELECT * FROM framed WHERE frontier IS NULL OR time + 31 > frontier
), prior AS (
  SELECT *, MAX(time) OVER (PARTITION BY vehicle_id, highway_id, direction
                            ORDER BY received_at, time, highway_id, segment
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM timely
), marked AS (
  SELECT *, CASE WHEN before IS NOT NULL AND before + 31 > frontier AND time <= before + 31
                 THEN 0 ELSE 1 END AS starts
  FROM prior
), numbered AS (
  SELECT *, SUM(starts) OVER (PARTITION BY vehicle_id, highway_id, direction
                              ORDER BY received_at, time, highway_id, segment
                              ROWS UNBOUNDED PRECEDING) AS run
  FROM marked
), passes AS (
  SELECT vehicle_id, highway_id, direction, MIN(time) AS start_time, MAX(time) AS end_time,
         CAST(MAX(position) AS BIGINT) - MIN(position) AS metres
  FROM numbered GROUP BY vehicle_id, highway_id, direction, run
  HAVING COUNT(*) >= 5 AND COUNT(DISTINCT segment) >= 5
), rated AS (
  SELECT *, CASE WHEN end_time > start_time
                   THEN CAST(metres AS DOUBLE) / CAST(end_time - start_time AS DOUBLE)
                        * CAST('2.23693629' AS DOUBLE)
                 WHEN metres > 0 THEN CAST('Infinity' AS DOUBLE) END AS avg_speed
  FROM passes
)
SELECT start_time, end_time, vehicle_id, highway_id, direction, avg_speed
FROM rated WHERE avg_speed > 60
"""

STREAM_TELEMATICS_JOB_SQL = (
    "SELECT 'speedfines' AS output, COUNT(*) AS rows FROM position_reports WHERE speed > 90\n"
    "UNION ALL SELECT 'accidents', COUNT(*) FROM (" + STREAM_ACCIDENTS_SQL + ") a\n"
    "UNION ALL SELECT 'avgspeedfines', COUNT(*) FROM (" + STREAM_AVG_SPEED_FINES_SQL + ") b\n"
)

STREAM_EXPORT_TEXT_SQL = (
    "SELECT 'speedfines' AS output, time, NULL::BIGINT AS start_time, NULL::BIGINT AS end_time, vehicle_id, highway_id,\n"
    "       segment, direction, NULL::INT AS position, speed, NULL::DOUBLE AS avg_speed\n"
    "FROM position_reports WHERE speed > 90\n"
    "UNION ALL SELECT 'accidents', NULL, start_time, end_time, vehicle_id, highway_id, segment, direction, position, NULL, NULL\n"
    "FROM (" + STREAM_ACCIDENTS_SQL + ") a\n"
    "UNION ALL SELECT 'avgspeedfines', NULL, start_time, end_time, vehicle_id, highway_id, NULL, direction, NULL, NULL, avg_speed\n"
    "FROM (" + STREAM_AVG_SPEED_FINES_SQL + ") b\n"
)
