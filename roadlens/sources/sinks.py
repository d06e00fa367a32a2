"""Writers for results: headerless comma-separated text and typed Parquet.

A result is a folder named after it under an output location. Writing
replaces an earlier result of the same name. By default the folder holds one
part file per task, written in parallel; ``single_file=True`` first
repartitions to one partition (a shuffle, so the stages before it stay
parallel) and yields exactly one part file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def result_path(output_dir: str, name: str) -> str:
    return f"{output_dir.rstrip('/')}/{name}"


def csv_lines(rows: DataFrame) -> DataFrame:
    """Each row as one comma-separated line in column ``value``.

    Integers are plain base 10 and doubles use the shortest text that reads
    back to the same value (``Infinity`` for an infinite one). Columns must
    hold no NULLs and no commas.
    """
    return rows.select(F.concat_ws(",", *[F.col(c).cast("string") for c in rows.columns]).alias("value"))


def write_lines(lines: DataFrame, output_dir: str, name: str, *, single_file: bool = False) -> str:
    """Writes column ``value`` as a text result, replacing an earlier one."""
    path = result_path(output_dir, name)
    if single_file:
        lines = lines.repartition(1)
    lines.select("value").write.mode("overwrite").text(path)
    return path


def write_csv(rows: DataFrame, output_dir: str, name: str, *, single_file: bool = False) -> str:
    """Writes rows as headerless comma-separated text, replacing an earlier result."""
    return write_lines(csv_lines(rows), output_dir, name, single_file=single_file)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads a headerless comma-separated result back with its schema."""
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("mode", "FAILFAST")
        .option("positiveInf", "Infinity")
        .option("negativeInf", "-Infinity")
        .csv(path)
    )


def write_table(rows: DataFrame, output_dir: str, name: str, *, single_file: bool = False) -> str:
    """Writes rows as a Parquet result, replacing an earlier one."""
    path = result_path(output_dir, name)
    if single_file:
        rows = rows.repartition(1)
    rows.write.mode("overwrite").parquet(path)
    return path
