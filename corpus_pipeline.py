"""Training-corpus pipeline: from raw documents to packed token sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is written
as Parquet and read again as the next stage's documents. All but the last keep the
columns of the documents. Run it with ``run(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import decontaminate, language_id, near_dedup, packing, pii
from roadlens.llm.storage import saved
from roadlens.llm.tokens import tokenizer_path
from roadlens.sources.tables import read_table
from roadlens.workspace import run_folder

TOKENIZER = "byte_bpe_50k.json"


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Name each document's language anew, and drop those in none: null texts and those without letters.

    The language models are trained on the documents' own labels, and what they find
    replaces missing and wrong ones. Without any label the languages stay unnamed.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language_id.detect(F.col("text"), model))
    return found.where(F.col("_found.lang") != language_id.UNKNOWN).withColumn("lang", F.col("_found.lang")).drop("_found")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows have numbers of their own here, as ids may be missing or repeated. They are
    stored, since a second run of the same plan could number the rows differently.
    """
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    found = near_dedup.near_duplicates(rows, id_col="_row").select("_row", "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = found.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    copies = found.join(first.select("first._row"), "_row", "left_anti")
    return rows.join(copies, "_row", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole shorter item."""
    found = decontaminate.with_overlap(docs, read_table(spark, tables_dir, "benchmark"), name="_overlap")
    return found.where(F.size("_overlap.hit_words") == 0).drop("_overlap")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count the characters anew."""
    masked = docs.withColumn("text", pii.masked(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the pieces of all documents in sequences of 1024 tokens."""
    return packing.pack_sequences(docs, tokenizer_path(TOKENIZER))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last stage's result for the table ``documents``."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
