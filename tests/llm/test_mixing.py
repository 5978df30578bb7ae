"""Mixing rates. All texts are invented words that tell their domain."""

import random

from ludostat.llm import mixing

COLUMNS = "doc_id long, text string, lang string, copies string"


def documents(spark, sizes):
    rng, rows = random.Random(6), []
    for lang, n in sizes.items():
        for _ in range(n):
            words = [f"{lang}{rng.randint(1, 40)}" if rng.random() < 0.9 else f"any{rng.randint(1, 40)}" for _ in range(rng.randint(5, 60))]
            rows.append((len(rows), " ".join(words), lang, "x"))
    return rows, spark.createDataFrame(rows, COLUMNS)


def test_targets_are_met_and_every_document_stays(spark):
    rows, docs = documents(spark, {"en": 150, "de": 60, "fr": 60, "xx": 40})
    targets = {"en": 0.4, "de": 0.3, "fr": 0.2, "es": 0.1}
    got = {r["doc_id"]: r for r in mixing.document_rates(docs, targets).collect()}
    assert len(got) == len(rows) and all(r["rate"] >= 1 and r["copies"] >= 1 for r in got.values())
    tokens, before = {}, {}
    for i, text, lang, _ in rows:
        before[lang] = before.get(lang, 0) + len(text.split())
        tokens[lang] = tokens.get(lang, 0) + got[i]["rate"] * len(text.split())
    total, untargeted = sum(tokens.values()), before["xx"] / sum(before.values())
    # The language without a target keeps its share; the others divide the rest 4 : 3 : 2.
    for lang, share in {"en": 4 / 9, "de": 3 / 9, "fr": 2 / 9}.items():
        assert abs(tokens[lang] / total - share * (1 - untargeted)) < 0.02
    assert abs(tokens["xx"] / total - untargeted) < 0.02
    mixed = mixing.mixed_documents(docs, targets)
    assert mixed.columns == docs.columns and mixed.select("doc_id").distinct().count() == len(rows)


def test_odd_documents_stay(spark):
    rows = [(1, None, "en", None), (2, "", None, None), (None, "one two", "de", None), (4, "word " * 50_000, "en", None), (4, "word " * 50_000, "en", None)]
    docs = spark.createDataFrame(rows, COLUMNS)
    assert mixing.mixed_documents(docs).count() >= len(rows) and mixing.mixed_documents(docs.where("false")).count() == 0
