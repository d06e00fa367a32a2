"""Readers for the tables in a folder of Parquet files.

Each table lives at ``<folder>/<name>.parquet``. Readers return plain lazy
DataFrames, so Catalyst pushes filters and column selections into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

POSITION_REPORTS = "position_reports"
REPORT_LINES = "report_lines"
FEED_FILES = "feed_files"
ENFORCEMENT_ZONES = "enforcement_zones"

REPORT_LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_id", LongType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def position_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded position reports, one row per received report."""
    return read_table(spark, tables_dir, POSITION_REPORTS)


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw text feed: one row per delivered line."""
    return read_table(spark, tables_dir, REPORT_LINES)


def feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of delivered feed files."""
    return read_table(spark, tables_dir, FEED_FILES)


def enforcement_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of highway under average-speed control."""
    return read_table(spark, tables_dir, ENFORCEMENT_ZONES)
