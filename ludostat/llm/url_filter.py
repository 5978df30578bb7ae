"""URL filter: explicit rules first, and a model of the rules' own decisions for the rest."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (host and path prefix, verdict)
RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
# Character n-grams of these lengths are hashed into so many features.
LENGTHS = (3, 4, 5)
FEATURES = 1 << 16
# The model is fitted on at most this many labelled URLs, chosen by a hash of the URL.
LABELLED = 20_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://``, A-Z lower-cased, and the path; both empty without one."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]], value: int = 0) -> Column:
    """The longest rule (or with ``value`` 1 its verdict) that fits a host or its parent domains, else null."""
    found = []
    for rule in sorted(rules, key=lambda r: -len(r[0])):
        name, slash, rest = rule[0].partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        found.append(F.when(fits, F.lit(rule[value])))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _grams(host: Column, path: Column) -> Column:
    """Character n-grams, host and path kept apart by their prefix."""

    def grams(text: Column, n: int, prefix: str) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(prefix), F.substring(text, i, F.lit(n))))

    marked = [(F.concat(F.lit("^"), host, F.lit("$")), "h"), (F.concat(path, F.lit("$")), "p")]
    return reduce(F.concat, [grams(text, n, prefix) for text, prefix in marked for n in LENGTHS])


def fitted_model(labelled: DataFrame):
    """Logistic regression from ``labelled(host, path, label)``, or the only label there is (0 if none)."""
    sample = labelled.orderBy(F.xxhash64("host", "path"), "host", "path").limit(LABELLED)
    sample = sample.withColumn("grams", _grams(F.col("host"), F.col("path"))).cache()
    try:
        labels = [r[0] for r in sample.select("label").distinct().collect()]
        if len(labels) < 2:
            return labels[0] if labels else 0.0
        hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
        regression = LogisticRegression(maxIter=50, regParam=1e-3)
        return Pipeline(stages=[hashing, regression]).fit(sample)
    finally:
        sample.unpersist()


def judged_urls(pages: DataFrame, rules: list[tuple[str, str]] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, block_score.

    The longest fitting rule decides. Where none fits, the verdict is the model's, trained
    on ``labelled(url, label)`` with label 1 for block, or by default on the URLs that the
    rules decide. ``block_score`` is the model's probability of block, null where a rule
    decided. A null URL, or one without ``://``, has an empty host and path. Repeated rows
    are judged alike. Only ``page_id`` and ``url`` are read.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = parts.select(
        "*",
        matching_rule(F.col("host"), F.col("path"), rules).alias("rule"),
        matching_rule(F.col("host"), F.col("path"), rules, 1).alias("ruled"),
    )
    if labelled is None:
        known = judged.where("rule is not null").select("host", "path", F.expr("double(ruled = 'block')").alias("label"))
    else:
        host, path = host_and_path(F.col("url").cast("string"))
        known = labelled.select(host.alias("host"), path.alias("path"), F.col("label").cast("double")).where("label is not null")
    model = fitted_model(known.distinct())
    if isinstance(model, float):
        scored = judged.withColumn("score", F.lit(model))
    else:
        scored = model.transform(judged.withColumn("grams", _grams(F.col("host"), F.col("path"))))
        scored = scored.withColumn("score", vector_to_array("probability")[1])
    return scored.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("ruled", F.when(F.col("score") >= 0.5, "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("score")).alias("block_score"),
    )
