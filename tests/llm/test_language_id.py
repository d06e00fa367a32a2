"""Accuracy on held-out documents, and mixtures."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadlens.llm.language_id import detect, train


def test_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("text is not null and lang is not null")
    held = F.xxhash64("doc_id") % 3 == 0
    model = train(docs.where(~held))
    found = docs.where(held & F.col("text").rlike("[a-z]")).select("lang", detect(F.col("text"), model).alias("d"))
    right = found.select(F.avg((F.col("lang") == F.col("d.lang")).cast("int"))).first()[0]
    assert right > 0.95


def test_mixture_names_the_larger_part(spark):
    # Made-up labelled sentences in two languages.
    rows = [("en", "the weather is nice and they went with that"), ("de", "das Wetter ist schön und sie gingen nicht")] * 5
    model = train(spark.createDataFrame([*rows, (None, "zzz"), ("fr", None)], "lang string, text string"))
    assert model.languages == ["de", "en"]
    text = "das Wetter ist schön und sie gingen nicht " * 3 + "the weather is nice " * 2
    texts = spark.createDataFrame([(text,), (None,), ("",), ("12 — 34 …",), ("é",)], "text string")
    found = [x.d for x in texts.select(detect(F.col("text"), model).alias("d")).collect()]
    assert found[0].lang == "de" and 0.5 < found[0].score < 0.9
    assert [x.lang for x in found[1:4]] == ["und"] * 3
    assert found[4].lang in model.languages


def test_no_rows(no_documents):
    model = train(no_documents.withColumn("lang", F.lit(None).cast("string")))
    assert model.languages == []
    assert no_documents.select(detect(F.col("text"), model)).count() == 0
