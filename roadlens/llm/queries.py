"""Jobs over a folder of tables: each applies one operator to a whole table and digests its result.

Texts, spans and files stay with the operators; the jobs return one compact row for
each document, page or piece. Tables lie at ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import bpe, collocations, decontaminate, fingerprint, language_id, licences, near_dedup, packing, pii, repeats, resample, token_store, url_filter
from roadlens.llm.tokens import tokenizer_path
from roadlens.sources.tables import read_table
from roadlens.workspace import run_folder

TOKENIZER = "byte_bpe_50k.json"


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document that strings of 400 bytes found elsewhere cover, and a hash of the rest."""
    spans = F.col("spans")
    return repeats.cut_repeats(_texts(spark, tables_dir), length=400).select(
        "doc_id",
        (F.octet_length("kept") + F.aggregate(spans, F.lit(0), lambda n, x: n + x["end"] - x["start"])).cast("long").alias("n_bytes"),
        F.aggregate(spans, F.lit(0), lambda n, x: n + x["end"] - x["start"]).cast("long").alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def licence_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and recognised licence notices of each document."""
    found = _texts(spark, tables_dir).select("doc_id", licences.licences(F.col("text")).alias("f")).select("doc_id", "f.*")
    named, noticed = F.col("phrases.label"), F.col("spans.label")
    listed = lambda x: F.concat_ws(",", F.array_sort(F.array_distinct(x)))
    score = F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").cast("long").alias("first_word"),
        F.array_max("phrases.word").cast("long").alias("last_word"),
        listed(named).alias("base_labels"),
        listed(F.concat(named, noticed)).alias("labels"),
        score.alias("score"),
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of benchmark items, and which items."""
    found = decontaminate.with_overlap(_texts(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    found = found.select("doc_id", "overlap.*")
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of a copy whose last quarter comes from the next document."""
    return fingerprint.compare_edited(_texts(spark, tables_dir))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or model."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"))


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by models trained on three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.train(docs.where(~_held_out(F.col("doc_id"))).select("text", "lang"))
    found = docs.select("doc_id", language_id.detect(F.col("text"), model).alias("d"))
    return found.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), F.col("d.lang").alias("lang_pred"), "d.score")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in each document, and the score of the surest."""
    spans = _texts(spark, tables_dir).select("doc_id", pii.personal_spans(F.col("text")).alias("spans"))
    base = F.filter("spans", lambda x: x["kind"] != "iban")
    listed = lambda x: F.concat_ws(",", F.transform(x, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return spans.select(
        "doc_id",
        *(count(x) for x in ("email", "ip", "card", "phone")),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.array_max("spans.score").alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles overlap by at least 85 %."""
    return near_dedup.near_duplicates(_texts(spark, tables_dir), shingle_words=3, min_similarity=0.85)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1024 tokens."""
    return packing.pack_sequences(_texts(spark, tables_dir), tokenizer_path(TOKENIZER), end_id=2, capacity=1024)


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, written to wavelet-matrix shards and read back."""
    path = run_folder(spark, "tokens")
    token_store.write_tokens(_texts(spark, tables_dir), path, tokenizer_path(TOKENIZER), end_id=0)
    return token_store.read_tokens(spark, path, with_ids=False)


def encoded_and_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of each document and the text that they decode to, as counts and hashes."""
    path = tokenizer_path(TOKENIZER)
    ids = _texts(spark, tables_dir).select("doc_id", bpe.encoded(F.col("text"), path).alias("ids"))
    return ids.select("doc_id", "ids", bpe.decoded(F.col("ids"), path).alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def target_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents for likeness to the benchmark's texts, and ranks of the 5 % drawn by them."""
    return resample.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stick together most."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))
