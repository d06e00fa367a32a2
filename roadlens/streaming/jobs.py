"""Streaming jobs over position reports and the text feed.

Each job reads a stream, keeps its checkpoint and results under one job
folder, and can be stopped and restarted at any point. The functions taking
``(spark, tables_dir)`` replay a stored table through the job in arrival
order (see ``replay``) and return what the job wrote once the whole input is
processed; their work grows with the table like the batch jobs'.
"""

from __future__ import annotations

import time
from contextlib import contextmanager
from typing import Callable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from roadlens import schema
from roadlens.operators import detectors
from roadlens.sources import feed, tables
from roadlens.streaming import replay, steps
from roadlens.streaming.corrections import RESULT_COLUMNS, CorrectedResults
from roadlens.streaming.runner import MicroBatchJob
from roadlens.workspace import run_folder

SLICE_SECONDS = 3600
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run_slices(
    rep: replay.Replay, start: Callable[[], StreamingQuery], *, stop_after: Optional[Callable[[int], bool]] = None
) -> None:
    """Publishes the slices one by one and runs the query to completion after each.

    Every run restarts from the checkpoint. For slices where ``stop_after(index)``
    holds, the query is first started on a processing-time trigger and
    stopped while its first micro-batch is running (or right after it), so
    the next run has to redo or skip that batch exactly once.
    """
    for index in range(len(rep.slices)):
        rep.publish(index)
        if stop_after is not None and stop_after(index):
            query = start(interrupt=True)
            deadline = time.time() + 60
            while (
                query.isActive
                and query.lastProgress is None
                and not query.status.get("isTriggerActive")
                and time.time() < deadline
            ):
                time.sleep(0.01)
            query.stop()
        query = start()
        query.awaitTermination()
        if query.exception():
            raise query.exception()


@contextmanager
def state_partitions(spark: SparkSession, partitions: Optional[int] = None):
    """Sizes and places the state of streaming queries started inside the block.

    A stateful query fixes its number of state partitions from
    ``spark.sql.shuffle.partitions`` when it first starts and keeps it across
    restarts. The default here is the cluster's parallelism, so a small local
    session does not keep hundreds of nearly empty state stores and a large
    cluster gets one per core. State is kept in RocksDB, on disk, because it
    may outgrow the executors' memory.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(partitions or spark.sparkContext.defaultParallelism),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    }
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _starter(writer_factory, spark: SparkSession):
    def start(interrupt: bool = False) -> StreamingQuery:
        writer = writer_factory()
        if interrupt:
            writer = writer.trigger(processingTime="100 milliseconds")
        else:
            writer = writer.trigger(availableNow=True)
        with state_partitions(spark):
            return writer.start()

    return start


def _report_replay(spark: SparkSession, tables_dir: str, folder: str, slice_seconds: int) -> replay.Replay:
    reports = tables.position_reports(spark, tables_dir)
    return replay.stage(spark, reports, F.col("received_at"), f"{folder}/input", slice_seconds=slice_seconds)


# ---------------------------------------------------------------- stateless and native jobs


def speed_fines_stream(stream: DataFrame, output: str, checkpoint: str):
    """Appends the speed fines of a report stream to a Parquet result; exactly once via the sink log."""
    return (
        detectors.speed_fines(stream)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )


def stream_speed_fines(spark: SparkSession, tables_dir: str, *, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Speed fines issued continuously while the reports arrive."""
    folder = run_folder(spark, "stream_speed_fines")
    rep = _report_replay(spark, tables_dir, folder, slice_seconds)
    out = f"{folder}/results/{schema.SPEED_FINES_RESULT}"
    _run_slices(rep, _starter(lambda: speed_fines_stream(rep.read_stream(), out, f"{folder}/checkpoint"), spark))
    return spark.read.schema(schema.SPEED_FINE).parquet(out)


def dedupe_stream(stream: DataFrame, output: str, checkpoint: str):
    """Passes each distinct report on the first time it arrives.

    Copies may arrive arbitrarily far apart, so a batch is compared with all that
    earlier ones passed on. Copies are equal in ``received_at`` too, which spares
    reading reports received at other times. Each batch has its own folder, and
    one that is run again replaces it.
    """
    known = StructType([*schema.POSITION_REPORT.fields, StructField("batch", LongType())])

    def pass_on(batch: DataFrame, batch_id: int) -> None:
        reports = batch.select(schema.REPORT_COLUMNS)
        new = reports.distinct()
        if batch_id > 0:
            received, micros = F.col("received_at"), F.unix_micros("received_at")
            first, last = (F.timestamp_micros(F.lit(x).cast("long")) for x in reports.agg(F.min(micros), F.max(micros)).first())
            earlier = batch.sparkSession.read.schema(known).parquet(output).where(F.col("batch") < batch_id)
            earlier = earlier.where(received.isNull() | received.between(first, last))
            new = reports.subtract(earlier.select(schema.REPORT_COLUMNS))
        new.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    return stream.writeStream.foreachBatch(pass_on).option("checkpointLocation", checkpoint)


def stream_dedupe_reports(spark: SparkSession, tables_dir: str, *, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Retransmitted reports dropped from the live stream."""
    folder = run_folder(spark, "stream_dedupe_reports")
    rep = _report_replay(spark, tables_dir, folder, slice_seconds)
    out = f"{folder}/results/reports"
    _run_slices(rep, _starter(lambda: dedupe_stream(rep.read_stream(), out, f"{folder}/checkpoint"), spark))
    return spark.read.schema(schema.POSITION_REPORT).parquet(out).select(schema.REPORT_COLUMNS)


def fine_counts_stream(stream: DataFrame, output: str, checkpoint: str, *, window_seconds: int = 900):
    """Speed fines per highway in tumbling windows of report time, updated as late fines arrive.

    No watermark: a window stays open for late fines forever. The state holds
    one count per window, highway and vehicle, spread over the state
    partitions; each micro-batch writes the counts it changed (update mode)
    to its own folder. ``fine_counts`` turns them into per-window totals.
    """
    fines = detectors.speed_fines(stream)
    per_vehicle = fines.groupBy(
        (F.floor(F.col("time") / F.lit(window_seconds)) * F.lit(window_seconds)).cast("long").alias("window_start"),
        "highway_id",
        "vehicle_id",
    ).agg(F.count(F.lit(1)).alias("fines"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    return (
        per_vehicle.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )


def fine_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current fines and distinct vehicles per window and highway from the written updates.

    A vehicle's count only grows, so its latest value is its largest; both
    steps are aggregates with map-side partials.
    """
    updates = spark.read.parquet(output)
    latest = updates.groupBy("window_start", "highway_id", "vehicle_id").agg(F.max("fines").alias("fines"))
    return latest.groupBy("window_start", "highway_id").agg(
        F.sum("fines").alias("fines"), F.count(F.lit(1)).alias("vehicles")
    )


def stream_fine_counts_per_quarter_hour(
    spark: SparkSession, tables_dir: str, *, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Speed fines per highway and fifteen minutes of report time, kept current on a stream."""
    folder = run_folder(spark, "stream_fine_counts_per_quarter_hour")
    rep = _report_replay(spark, tables_dir, folder, slice_seconds)
    out = f"{folder}/results/fine_counts"
    _run_slices(rep, _starter(lambda: fine_counts_stream(rep.read_stream(), out, f"{folder}/checkpoint"), spark))
    return fine_counts(spark, out)


def ingest_stream(lines: DataFrame, output: str, checkpoint: str):
    """Decodes feed lines as files are delivered; malformed lines go to a quarantine result.

    Decoded rows land in ``<output>/result=decoded`` and set-aside lines in
    ``<output>/result=quarantine``; the file sink's log makes each line
    appear exactly once across restarts.
    """
    parsed = feed.parse(lines)
    good = F.col("reason").isNull()
    ids = [c for c in ("line_id", "file_id", "file_name", "line_no") if c in lines.columns]
    out = parsed.select(
        F.when(good, F.lit("decoded")).otherwise(F.lit("quarantine")).alias("result"),
        *ids,
        F.when(~good, F.col("line")).alias("line"),
        "reason",
        *[F.when(good, F.col(f"_val_{name}")).alias(name) for _, name, _ in feed.DECODED_CELLS],
    )
    return (
        out.writeStream.format("parquet")
        .partitionBy("result")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )


def text_lines_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed files dropped anywhere under ``folder`` as a stream of lines: ``file_name`` and ``line``.

    Lines end at ``\n`` only, so a carriage return stays in its line. A
    byte-order mark at the start of a file is no part of its first line.
    """
    return spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def start_ingest(
    spark: SparkSession, source: str, folder: str, *, text: bool = False, trigger: Optional[dict] = None
) -> StreamingQuery:
    """Starts decoding the feed files that arrive in ``source`` (a table of lines, or raw text).

    Results and the checkpoint go under ``folder``; ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (default: keep running, a batch whenever
    files arrive).
    """
    if text:
        lines = text_lines_stream(spark, source)
    else:
        lines = spark.readStream.schema(tables.REPORT_LINE_SCHEMA).parquet(source)
    writer = ingest_stream(lines, f"{folder}/results", f"{folder}/checkpoint")
    if trigger:
        writer = writer.trigger(**trigger)
    with state_partitions(spark):
        return writer.start()


def _ingest(spark: SparkSession, tables_dir: str, slice_seconds: int) -> str:
    folder = run_folder(spark, "stream_ingest_lines")
    lines = tables.report_lines(spark, tables_dir)
    files = tables.feed_files(spark, tables_dir).select("file_id", "delivered_at")
    delivered = lines.join(files, "file_id", "left")
    rep = replay.stage(spark, delivered, F.col("delivered_at"), f"{folder}/input", slice_seconds=slice_seconds)
    out = f"{folder}/results"
    _run_slices(rep, _starter(lambda: ingest_stream(rep.read_stream(), out, f"{folder}/checkpoint"), spark))
    return out


def stream_ingest_lines(spark: SparkSession, tables_dir: str, *, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Feed files decoded continuously as they are delivered; returns the decoded reports."""
    out = _ingest(spark, tables_dir, slice_seconds)
    written = StructType([*schema.DECODED_REPORT.fields, StructField("result", StringType())])
    return spark.read.schema(written).parquet(out).where(F.col("result") == "decoded").select(*feed.DECODED_COLUMNS)


# ---------------------------------------------------------------- jobs with explicit state


def _micro_batch(
    spark: SparkSession,
    tables_dir: str,
    label: str,
    job_steps: list,
    *,
    slice_seconds: int,
    stop_after: Optional[Callable[[int], bool]] = None,
    text: tuple[str, ...] = (),
) -> MicroBatchJob:
    folder = run_folder(spark, label)
    rep = _report_replay(spark, tables_dir, folder, slice_seconds)
    job = MicroBatchJob(spark, f"{folder}/job", job_steps, text)

    def writer():
        return job.read(rep.read_stream()).writeStream.foreachBatch(job.process).option(
            "checkpointLocation", f"{folder}/checkpoint"
        )

    _run_slices(rep, _starter(writer, spark), stop_after=stop_after)
    job.flush()
    return job


def stream_accidents(spark: SparkSession, tables_dir: str, *, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Accident alerts raised continuously, judging stopped reports in arrival order."""
    job = _micro_batch(spark, tables_dir, "stream_accidents", [steps.accidents_step()], slice_seconds=slice_seconds)
    return job.results(schema.ACCIDENTS_RESULT, schema.ACCIDENT)


def stream_avg_speed_fines(spark: SparkSession, tables_dir: str, *, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Average-speed fines on a stream, sessions closed by event time, late reports dropped."""
    job = _micro_batch(
        spark, tables_dir, "stream_avg_speed_fines", [steps.avg_speed_fines_step()], slice_seconds=slice_seconds
    )
    return job.results(schema.AVG_SPEED_FINES_RESULT, schema.AVG_SPEED_FINE)


def stream_late_zone_rows(spark: SparkSession, tables_dir: str, *, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """The in-zone reports the streaming average-speed job drops as too late."""
    job = _micro_batch(
        spark, tables_dir, "stream_late_zone_rows", [steps.late_zone_rows_step()], slice_seconds=slice_seconds
    )
    return job.results(steps.LATE_ZONE_ROWS, schema.POSITION_REPORT)


THREE_RESULTS = {
    schema.SPEED_FINES_RESULT: schema.SPEED_FINE,
    schema.ACCIDENTS_RESULT: schema.ACCIDENT,
    schema.AVG_SPEED_FINES_RESULT: schema.AVG_SPEED_FINE,
}


def _three_results(job: MicroBatchJob) -> DataFrame:
    parts = [
        job.results(name, shape).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
        for name, shape in THREE_RESULTS.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def telematics_steps() -> list:
    return [steps.speed_fines_step(), steps.accidents_step(), steps.avg_speed_fines_step()]


def start_telematics(
    spark: SparkSession, source: str, folder: str, *, trigger: Optional[dict] = None, text: bool = False
) -> tuple[StreamingQuery, MicroBatchJob]:
    """Starts the three detectors over report files arriving in ``source``.

    With ``text`` the results are headerless comma-separated lines instead of Parquet.

    ``source`` is a folder that receives Parquet files of position reports.
    Results, state and the checkpoint go under ``folder``; the returned job
    reads results (``job.results``) and, once the input has ended, closes the
    sessions still open (``job.flush()``). Restarting with the same folder
    resumes where the last run stopped.
    """
    job = MicroBatchJob(spark, f"{folder}/job", telematics_steps(), tuple(THREE_RESULTS) if text else ())
    stream = job.read(spark.readStream.schema(schema.POSITION_REPORT).parquet(source))
    writer = stream.writeStream.foreachBatch(job.process).option("checkpointLocation", f"{folder}/checkpoint")
    if trigger:
        writer = writer.trigger(**trigger)
    with state_partitions(spark):
        return writer.start(), job


def stream_telematics_job(spark: SparkSession, tables_dir: str, *, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """All three detectors as one streaming job over one input; returns each result's row count."""
    job = _micro_batch(spark, tables_dir, "stream_telematics_job", telematics_steps(), slice_seconds=slice_seconds)
    return _three_results(job)


def stream_restart_telematics_job(
    spark: SparkSession, tables_dir: str, *, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """The streaming job interrupted and restarted from its checkpoints; returns row counts.

    Besides restarting after every slice, the job is interrupted while
    processing every other slice and then resumed.
    """
    job = _micro_batch(
        spark,
        tables_dir,
        "stream_restart_telematics_job",
        telematics_steps(),
        slice_seconds=slice_seconds,
        stop_after=lambda index: index % 2 == 0,
    )
    return _three_results(job)


def text_results(
    spark: SparkSession, tables_dir: str, *, slice_seconds: int = SLICE_SECONDS, stop_after: Optional[Callable[[int], bool]] = None
) -> MicroBatchJob:
    """Replays the reports through the three detectors, which write their results as text."""
    return _micro_batch(
        spark, tables_dir, "stream_export_text", telematics_steps(), slice_seconds=slice_seconds, stop_after=stop_after, text=tuple(THREE_RESULTS)
    )


def stream_export_text(spark: SparkSession, tables_dir: str, *, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """The three results of the report stream as text lines, read back with their result's name."""
    job = text_results(spark, tables_dir, slice_seconds=slice_seconds)
    rows = spark.createDataFrame([], "output string")
    for name, shape in THREE_RESULTS.items():
        rows = rows.unionByName(job.results(name, shape).withColumn("output", F.lit(name)), allowMissingColumns=True)
    return rows.select(RESULT_COLUMNS)


# ---------------------------------------------------------------- live text, corrected by late files


def start_text_telematics(
    spark: SparkSession, source: str, folder: str, *, trigger: Optional[dict] = None
) -> tuple[StreamingQuery, CorrectedResults]:
    """Starts the three detectors over raw text files arriving in ``source``.

    The returned object reads the current results and the malformed lines.
    Restarting with the same folder resumes where the last run stopped.
    """
    job = CorrectedResults(spark, f"{folder}/job")
    lines = text_lines_stream(spark, source)
    writer = lines.writeStream.foreachBatch(job.process).option("checkpointLocation", f"{folder}/checkpoint")
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(), job


def text_telematics(
    spark: SparkSession, tables_dir: str, *, slice_seconds: int = SLICE_SECONDS, stop_after: Optional[Callable[[int], bool]] = None
) -> CorrectedResults:
    """Replays the feed's text files by delivery time through the live job."""
    folder = run_folder(spark, "stream_text_telematics_job")
    files = tables.feed_files(spark, tables_dir).select("file_id", "delivered_at")
    lines = tables.report_lines(spark, tables_dir).join(files, "file_id", "left")
    rep = replay.stage(
        spark, lines, F.col("delivered_at"), f"{folder}/input", slice_seconds=slice_seconds, kind=replay.TextReplay
    )

    def start(interrupt: bool = False) -> StreamingQuery:
        trigger = {"processingTime": "100 milliseconds"} if interrupt else {"availableNow": True}
        return start_text_telematics(spark, rep.source, folder, trigger=trigger)[0]

    _run_slices(rep, start, stop_after=stop_after)
    return CorrectedResults(spark, f"{folder}/job")


def stream_text_telematics_job(
    spark: SparkSession, tables_dir: str, *, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """The three results of the live text feed, each row with its result's name."""
    return text_telematics(spark, tables_dir, slice_seconds=slice_seconds).all_results()
