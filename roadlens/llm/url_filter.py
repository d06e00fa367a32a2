"""URL filter: explicit rules first, then a logistic regression on character n-grams.

The rules label the URLs that they fit, and a bounded sample of these teaches the
model. It judges the URLs that no rule fits by the n-grams of host and path.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

#: Host and path prefixes with their verdicts; a host stands for its subdomains too.
RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}

NGRAM = 4
FEATURES = 1 << 14
#: Labelled URLs that the model learns from at most, chosen by a hash.
TRAINING_URLS = 20_000


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path begins the URL's; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda x: (len(x), x)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _ngrams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, each part marked by its own border."""
    whole = F.concat(F.lit("^"), host, F.lit("|"), path, F.lit("$"))
    starts = F.sequence(F.lit(1), F.greatest(F.length(whole) - NGRAM + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.substring(whole, i, F.lit(NGRAM)))


def judge_urls(
    pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", rules: dict[str, str] = RULES, training_urls: int = TRAINING_URLS
) -> DataFrame:
    """Id, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every row.

    Null URLs and those without ``://`` have an empty host and path. Where no rule
    fits, the model decides; if the rules label no URL, or all alike, such URLs get
    that label, or else are allowed. Repeated rows are judged one by one, null ids
    are kept, other columns are ignored.
    """
    url = F.col(url_col)
    rows = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    rows = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    blocked = [x for x, verdict in rules.items() if verdict == BLOCK]
    by_rule = F.when(F.col("rule").isin(blocked), F.lit(BLOCK)).when(F.col("rule").isNotNull(), F.lit(ALLOW))
    labelled = (
        rows.where("rule is not null")
        .select("host", "path", (by_rule == BLOCK).cast("double").alias("label"))
        .distinct()
        .orderBy(F.xxhash64("host", "path"), "host", "path")
        .limit(training_urls)
    )
    sample = labelled.toArrow()
    labels = set(sample["label"].to_pylist())
    if len(labels) < 2:
        other = F.lit(BLOCK if labels == {1.0} else ALLOW)
        judged = rows.withColumn("verdict", F.coalesce(by_rule, other))
    else:
        hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_ngrams", outputCol="_features")
        ngrams = _ngrams(F.col("host"), F.col("path"))
        # Both labels weigh the same in all, so the model does not just take sides with the more frequent one.
        blocking = sum(sample["label"].to_pylist()) / len(sample)
        weight = F.when(F.col("label") == 1, 0.5 / blocking).otherwise(0.5 / (1 - blocking))
        train = pages.sparkSession.createDataFrame(sample).coalesce(2).withColumn("_weight", weight)
        train = hashing.transform(train.withColumn("_ngrams", ngrams))
        model = LogisticRegression(
            featuresCol="_features", labelCol="label", weightCol="_weight", predictionCol="_blocked", regParam=0.01, maxIter=30, standardization=False
        ).fit(train)
        judged = model.transform(hashing.transform(rows.withColumn("_ngrams", ngrams)))
        by_model = F.when(F.col("_blocked") == 1, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
        judged = judged.withColumn("verdict", F.coalesce(by_rule, by_model))
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", "verdict")
