from __future__ import annotations

import os

import pytest

#: Made-up texts that strain an operator: null, empty, blank, repeated, very long, odd characters.
ODD_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "Two words",
    "Two words",
    "same three words " * 40,
    "same three words " * 40,
    "Ünïcode ßtraße — \u2003 日本語 \x1c text\r\n\r\nnext line",
    "a" * 3000,
    "long text with many words and a number 12345 in it, " * 4000,
    "don't   stop . , !? ... <|endoftext|> @ + - [x]",
]


@pytest.fixture(scope="session")
def documents(spark, data_dir):
    """The small document table with odd texts appended, and a column named like a result."""
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(10**6 + 7 * i, x) for i, x in enumerate(ODD_TEXTS)], "doc_id long, text string")
    return docs.unionByName(odd).selectExpr("doc_id", "text", "1 as kept", "'x' as spans", "2 as id", "3 as row").cache()


@pytest.fixture(scope="session")
def texts(documents):
    return {x.doc_id: x.text for x in documents.select("doc_id", "text").collect()}


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
