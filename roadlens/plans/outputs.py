"""Jobs that write results: the telematics job and its exports.

``telematics_job`` is the end-to-end batch job: decode the text feed, run the
three detectors and write three result folders. ``detect_all`` does the same
from the typed report table. Both read their input once: the rows any
detector needs are selected, persisted and shared by the three writes.
"""

from __future__ import annotations

import argparse
import sys

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens import schema
from roadlens.operators import detectors, sessions
from roadlens.sources import feed, sinks, tables
from roadlens.workspace import run_folder

DETECTOR_COLUMNS = ["time", "vehicle_id", "speed", "highway_id", "direction", "segment", "position"]
QUARANTINE_RESULT = "quarantine"


def _needed_by_detectors(decoded: bool = False):
    """Reports some detector looks at; ``decoded=True`` reads the parsed ``_val_`` columns."""
    speed = F.col("_val_speed" if decoded else "speed")
    segment = F.col("_val_segment" if decoded else "segment")
    return (
        (speed > F.lit(schema.SPEED_LIMIT))
        | (speed == 0)
        | segment.between(F.lit(schema.FIRST_SEGMENT), F.lit(schema.LAST_SEGMENT))
    )


def detector_rows(reports: DataFrame) -> DataFrame:
    """The reports any of the three detectors looks at, and only the columns they use.

    Each detector filters its own rows first (fast, stopped, in the zone),
    so dropping every other row changes none of the results.
    """
    return reports.where(_needed_by_detectors()).select(*DETECTOR_COLUMNS)


def three_results(reports: DataFrame) -> dict[str, DataFrame]:
    return {
        schema.SPEED_FINES_RESULT: detectors.speed_fines(reports),
        schema.ACCIDENTS_RESULT: detectors.accidents(reports),
        schema.AVG_SPEED_FINES_RESULT: sessions.avg_speed_fines(reports),
    }


def _counts(spark: SparkSession, paths: dict[str, str], reader) -> DataFrame:
    parts = [
        reader(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
        for name, path in paths.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def detect_all(
    spark: SparkSession, reports: DataFrame, output_dir: str, *, single_file: bool = False
) -> DataFrame:
    """Writes speedfines, accidents and avgspeedfines as Parquet results under ``output_dir``.

    Earlier results of the same names are replaced. Returns one row per
    result: its name and the row count read back from what was written.
    """
    shared = detector_rows(reports).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        paths = {
            name: sinks.write_table(result, output_dir, name, single_file=single_file)
            for name, result in three_results(shared).items()
        }
    finally:
        shared.unpersist()
    return _counts(spark, paths, spark.read.parquet)


def decoded_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines with their text and reason, and decoded reports that some detector looks at."""
    where = [c for c in ("line_id", "file_id", "file_name", "line_no") if c in lines.columns]
    malformed = F.col("reason").isNotNull()
    return feed.keep_where(
        feed.parse(lines),
        malformed | _needed_by_detectors(decoded=True),
        [*[F.col(c) for c in where], F.when(malformed, F.col("line")).alias("line"), F.col("reason"), *feed.decoded_values()],
    )


def telematics_job(
    spark: SparkSession,
    lines_path: str,
    output_dir: str,
    *,
    single_file: bool = False,
    text: bool = False,
) -> DataFrame:
    """The whole job: decode the feed at ``lines_path`` and write three CSV results.

    The feed is a Parquet table of lines, or with ``text=True`` raw text
    files. Malformed lines are set aside, with their line ids and reasons, in
    a ``quarantine`` Parquet result; they never stop the job. Lines repeated
    by a retried delivery are decoded again. Results are headerless
    comma-separated text in the column order of each result and replace
    earlier results of the same names.
    """
    lines = feed.read_text_lines(spark, lines_path) if text else spark.read.parquet(lines_path)
    malformed = F.col("reason").isNotNull()
    kept = decoded_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sinks.write_table(
            kept.where(malformed).drop(*DETECTOR_COLUMNS),
            output_dir,
            QUARANTINE_RESULT,
        )
        decoded = kept.where(~malformed).select(*DETECTOR_COLUMNS)
        paths = {
            name: sinks.write_csv(result, output_dir, name, single_file=single_file)
            for name, result in three_results(decoded).items()
        }
    finally:
        kept.unpersist()
    return _counts(spark, paths, spark.read.text)


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m roadlens.plans.outputs <report_lines> <output folder>``."""
    parser = argparse.ArgumentParser(description="Decode the feed and write the three results.")
    parser.add_argument("lines", help="Parquet table of feed lines (line_id, file_id, line_no, line)")
    parser.add_argument("--text", action="store_true", help="read raw text files instead of a table")
    parser.add_argument("output", help="folder for the speedfines, accidents and avgspeedfines results")
    parser.add_argument("--single-file", action="store_true", help="write one file per result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("roadlens-telematics").getOrCreate()
    result = telematics_job(spark, args.lines, args.output, single_file=args.single_file, text=args.text)
    for row in result.collect():
        print(f"{row.output}\t{row.rows}")


# Jobs over a folder of tables, writing to a fresh folder under the checkpoint folder.


def export_speed_fines_text(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None, single_file: bool = False
) -> DataFrame:
    """Writes speed fines as comma-separated text lines and returns the written lines.

    A result already in ``output_dir`` is replaced.
    """
    output_dir = output_dir or run_folder(spark, "export_speed_fines_text")
    fines = detectors.speed_fines(tables.position_reports(spark, tables_dir))
    path = sinks.write_csv(fines, output_dir, schema.SPEED_FINES_RESULT, single_file=single_file)
    return spark.read.text(path)


def export_results_csv(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None, single_file: bool = False
) -> DataFrame:
    """Writes accidents and average-speed fines as headerless CSV; returns the written lines.

    Results already in ``output_dir`` are replaced; ``single_file`` writes one file for each.
    """
    output_dir = output_dir or run_folder(spark, "export_results_csv")
    reports = tables.position_reports(spark, tables_dir)
    results = {
        schema.ACCIDENTS_RESULT: detectors.accidents(reports),
        schema.AVG_SPEED_FINES_RESULT: sessions.avg_speed_fines(reports),
    }
    written = {
        name: sinks.write_csv(rows, output_dir, name, single_file=single_file) for name, rows in results.items()
    }
    parts = [spark.read.text(path).select(F.lit(name).alias("output"), "value") for name, path in written.items()]
    return parts[0].unionByName(parts[1])


def detect_all_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the three detectors over the report table in one job; returns result row counts."""
    return detect_all(
        spark, tables.position_reports(spark, tables_dir), run_folder(spark, "detect_all_reports")
    )


def run_telematics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the whole text-feed job over the folder's feed table; returns result row counts."""
    return telematics_job(
        spark,
        tables.table_path(tables_dir, tables.REPORT_LINES),
        run_folder(spark, "telematics_job"),
    )


def _reference_sql():
    from roadlens.operators.detectors import ACCIDENTS_SQL, SPEED_FINES_SQL
    from roadlens.operators.sessions import AVG_SPEED_FINES_SQL

    counts = f"""
SELECT 'speedfines' AS output, COUNT(*) AS rows FROM ({SPEED_FINES_SQL}) a
UNION ALL SELECT 'accidents', COUNT(*) FROM ({ACCIDENTS_SQL}) b
UNION ALL SELECT 'avgspeedfines', COUNT(*) FROM ({AVG_SPEED_FINES_SQL}) c
"""
    text = """
SELECT concat_ws(',', time, vehicle_id, highway_id, segment, direction, speed) AS value
FROM position_reports WHERE speed > 90
"""
    over_feed = f"WITH position_reports AS ({feed.INGEST_REPORT_LINES_SQL})\n{counts}"
    return counts, text, over_feed


# Reference SQL: result row counts over position_reports, the speed-fine text
# lines, and the result row counts over the decoded feed.
DETECT_ALL_REPORTS_SQL, EXPORT_SPEED_FINES_TEXT_SQL, TELEMATICS_JOB_SQL = _reference_sql()


if __name__ == "__main__":
    main(sys.argv[1:])
