"""Mixing documents to target shares of tokens per domain, with soft domain membership.

A classifier gives each document a probability for every domain. A document then adds its
tokens to all domains in these parts, and non-negative rates per document are fitted so
that the domains' expected totals match the targets. The fit is a projected gradient
descent on the squared relative errors. A document's rate after any step follows from its
own probabilities and the steps' errors, one short vector each, so a step is one
aggregation and only that vector passes through the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludostat.llm.storage import hashed_sample, stored

TARGETS = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}
FEATURES = 1 << 12
# The classifier is fitted on about this many labelled documents, chosen by a hash.
LABELLED = 10_000
# The fit ends when every domain's total is this close to its target, relative to it.
TOLERANCE = 1e-3
# How far the total may exceed the smallest possible one.
ROOM = 1.02
MOST_STEPS = 200


def _words(text: Column) -> Column:
    return F.filter(F.split(F.translate(F.lower(F.coalesce(text, F.lit(""))), "\n\t\r", "   "), " "), lambda w: w != "")


def domain_model(labelled: DataFrame) -> PipelineModel | str | None:
    """A classifier from ``labelled(doc_id, text, domain)``; with one domain its name, with none null."""
    sample = hashed_sample(labelled.where("text is not null and domain is not null"), LABELLED, "doc_id")
    sample = sample.select("domain", _words(F.col("text")).alias("words")).cache()
    try:
        domains = [r[0] for r in sample.select("domain").distinct().limit(2).collect()]
        if len(domains) < 2:
            return domains[0] if domains else None
        return Pipeline(
            stages=[
                StringIndexer(inputCol="domain", outputCol="label"),
                HashingTF(inputCol="words", outputCol="counts", numFeatures=FEATURES),
                Normalizer(inputCol="counts", outputCol="features"),
                LogisticRegression(maxIter=40, regParam=1e-3),
            ]
        ).fit(sample)
    finally:
        sample.unpersist()


def with_posteriors(docs: DataFrame, model: PipelineModel | str | None) -> tuple[DataFrame, list[str]]:
    """``docs(row, text)`` as row, n_tokens and posterior, with the domains the posterior is for."""
    words = docs.select("row", _words(F.col("text")).alias("words"))
    if not isinstance(model, PipelineModel):
        one = F.array(F.lit(1.0)).alias("posterior")
        return words.select("row", F.size("words").cast("long").alias("n_tokens"), one), [model or ""]
    domains = model.stages[0].labels
    scored = PipelineModel(model.stages[1:]).transform(words)
    posterior = vector_to_array("probability")
    return scored.select("row", F.size("words").cast("long").alias("n_tokens"), posterior.alias("posterior")), domains


def _rate(errors: list[list[float]]) -> Column:
    """A document's rate after gradient steps along ``errors``, from 1 and never below it: no document is lost."""
    if not errors:
        return F.lit(1.0)
    steps = F.array(*[F.array(*map(F.lit, e)) for e in errors])
    along = lambda e: sum((F.col("posterior")[d] * e[d] for d in range(len(errors[0]))), F.lit(0.0))
    return F.aggregate(steps, F.lit(1.0), lambda rate, e: F.greatest(F.lit(1.0), rate - along(e)))


def fitted_steps(memberships: DataFrame, domains: list[str], targets: dict[str, float]) -> list[list[float]]:
    """The gradient steps that bring expected totals of ``memberships(n_tokens, posterior)`` to the targets.

    The total is a little above the smallest at which no domain has to shrink, since documents that
    are repeated for one domain also add to others. A domain without a target keeps its present share,
    and targets of domains without any tokens are shared out among the others. Where the targets
    cannot be met, the fit ends as soon as a step brings the totals no closer.
    """
    k = range(len(domains))
    part = lambda d: F.col("posterior")[d]
    sums = memberships.agg(
        *[F.sum(F.col("n_tokens") * part(d)) for d in k],
        *[F.sum(F.col("n_tokens") * part(a) * part(b)) for a in k for b in k],
    ).first()
    have = np.array([x or 0.0 for x in sums[: len(domains)]])
    targeted = np.array([d in targets for d in domains]) & (have > 0)
    wanted = np.array([targets.get(d, 0.0) for d in domains]) * targeted
    if not wanted.sum():
        return []
    wanted = np.where(targeted, wanted / wanted.sum() * have[targeted].sum(), have)
    wanted *= ROOM * (have[wanted > 0] / wanted[wanted > 0]).max()
    scale = np.where(have > 0, have, 1.0)
    curve = np.array(sums[len(domains) :], float).reshape(len(domains), -1) / np.sqrt(np.outer(scale, scale))
    pace = 1 / max(np.linalg.eigvalsh(curve).max(), 1e-12)
    steps: list[list[float]] = []
    now, before = have, np.inf
    off = lambda: (np.abs(now - wanted) / np.maximum(wanted, 1e-3 * wanted.sum())).max()
    while len(steps) < MOST_STEPS and TOLERANCE < off() < 0.99 * before:
        before = off()
        steps.append((pace * (now - wanted) / scale).tolist())
        now = np.array(memberships.select("n_tokens", "posterior", _rate(steps).alias("rate")).agg(
            *[F.sum(F.col("n_tokens") * F.col("rate") * part(d)) for d in k]
        ).first())
    return steps


def _copies(rate: Column, key: Column) -> Column:
    """A whole number of copies whose mean over documents is the rate."""
    chance = F.pmod(F.xxhash64(key, F.lit(7)), F.lit(1 << 30)) / (1 << 30)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("long")


def document_rates(docs: DataFrame, targets: dict[str, float] = TARGETS, domain: str = "lang") -> DataFrame:
    """One row per document: doc_id, n_tokens, posterior (domain to probability), rate, copies.

    ``domain`` names the column that labels documents; a null label only keeps a document
    from being learnt from. A null or empty text has no tokens, so nothing depends on its
    rate. Repeated rows are documents of their own.
    """
    model = domain_model(docs.select("doc_id", "text", F.col(domain).cast("string").alias("domain")))
    rows, domains = with_posteriors(docs.select(F.col("doc_id").alias("row"), "text"), model)
    rows = stored(rows, "memberships")
    steps = fitted_steps(rows, domains, targets)
    named = F.map_from_arrays(F.array(*map(F.lit, domains)), "posterior")
    return rows.withColumn("rate", _rate(steps)).select(
        F.col("row").alias("doc_id"), "n_tokens", named.alias("posterior"), "rate", _copies(F.col("rate"), F.col("row")).alias("copies")
    )


def mixed_documents(docs: DataFrame, targets: dict[str, float] = TARGETS, domain: str = "lang") -> DataFrame:
    """``docs`` with each row repeated by its fitted rate, so that domains reach their targets."""
    model = domain_model(docs.select("doc_id", "text", F.col(domain).cast("string").alias("domain")))
    rows, domains = with_posteriors(docs.select(F.struct("*").alias("row"), "text"), model)
    memberships = stored(rows.select("n_tokens", "posterior"), "memberships")
    steps = fitted_steps(memberships, domains, targets)
    copies = _copies(_rate(steps), F.col("row.doc_id"))
    return rows.select("row", F.explode(F.array_repeat(F.lit(1), copies.cast("int")))).select("row.*")
