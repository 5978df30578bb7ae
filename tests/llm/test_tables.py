"""Operators on embeddings, URLs and chats, with made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludostat.llm import chat, embedding_join, neighbours, url_filter

VECTORS = "vec_id long, embedding array<double>"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 12))
    rows = [*centres, *(centres[rng.integers(0, 8, 300)] + 0.12 * rng.standard_normal((300, 12))), *[centres[0]] * 30]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None] * 12, [1.0, float("inf")] + [0.0] * 10]
    data = [(i, [float(x) for x in v]) for i, v in enumerate(rows)] + [(1000 + i, v) for i, v in enumerate(odd)]
    return np.array(rows), spark.createDataFrame(data, VECTORS).withColumn("node", F.lit("other"))


def test_similar_vectors_equal_brute_force(vectors):
    rows, df = vectors
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = np.arange(len(rows))
    while not np.array_equal(group, new := np.where(linked, group, len(rows)).min(axis=1)):
        group = new
    got = {r["vec_id"]: tuple(r)[1:] for r in embedding_join.similar_vectors(df).collect()}
    assert len(got) == len(rows) + 6
    for i in range(len(rows)):
        assert got[i] == (linked[i].sum() - 1, group[i], group[i] == i)
    assert all(got[i] == (0, i, True) for i in range(1000, 1006))


def test_nearest_recall_and_ties(vectors):
    rows, df = vectors
    got = {}
    for r in neighbours.nearest(df, df.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q, found in got.items():
        scores = (rows * rows[q]).sum(axis=1)
        best = [i for i in np.lexsort([np.arange(len(rows)), -scores]).tolist() if i != q][:20]
        hits += len(set(best) & set(found))
        assert len(found) == 20 and q not in found
    assert set(got) == set(range(0, len(rows), 20)) and hits >= 0.9 * 20 * len(got)


def test_url_verdicts(spark):
    urls = {
        1: ("http://Blog.Example.ORG/es/1?x=1", "blog.example.org", "/es/1", "example.org/es/", "block"),
        2: ("https://example.org/en/12#a", "example.org", "/en/12", "example.org/en/1", "block"),
        3: ("https://a.org/x", "a.org", "/x", "org/", "allow"),
        4: ("http://b.com/fr/1", "b.com", "/fr/1", "com/fr/", "allow"),
        5: ("http://b.com/de/1", "b.com", "/de/1", "com/de/", "block"),
        6: ("no address", "", "", None, None),
        7: (None, "", "", None, None),
        8: ("http://notorg/x", "notorg", "/x", None, None),
        9: ("http://c.net?q=/de/", "c.net", "", None, None),
    }
    pages = spark.createDataFrame([(i, u[0]) for i, u in urls.items()], "page_id long, url string").withColumn("rule", F.lit(1))
    got = {r["page_id"]: r for r in url_filter.judged_urls(pages).collect()}
    for i, (_, host, path, rule, verdict) in urls.items():
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert got[i]["verdict"] == verdict if verdict else got[i]["verdict"] in ("allow", "block")
    assert url_filter.judged_urls(pages.where("page_id = 7")).first()["verdict"] == "allow"


def test_url_model_generalizes(spark):
    known = [(f"http://site{i}.net/{'spam' if i % 2 else 'news'}/{i}", i % 2) for i in range(60)]
    pages = spark.createDataFrame([(1, "http://other.net/spam/7"), (2, "http://other.net/news/7")], "page_id long, url string")
    judged = url_filter.judged_urls(pages, [], spark.createDataFrame(known, "url string, label int"))
    assert {r["page_id"]: r["verdict"] for r in judged.collect()} == {1: "block", 2: "allow"}


def test_only_the_longest_snapshot_of_a_chat_is_kept(spark):
    hello, answer, more = ("user", "hello"), ("assistant", "hi"), ("user", None)
    chats = {1: [hello], 2: [hello, answer], 3: [hello, answer, more], 4: [hello, answer, more], 5: [answer, hello], 6: [(None, "<|im_end|>")]}
    rows = [(c, t, *turn) for c, turns in chats.items() for t, turn in enumerate(turns)]
    df = spark.createDataFrame([*rows, rows[0], (None, 0, "user", "lost")], "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.rendered_conversations(df).collect()}
    assert set(got) == {3, 5, 6} and got[3]["n_turns"] == 3
    assert got[5]["text"] == "<|im_start|>assistant\nhi<|im_end|>\n<|im_start|>user\nhello<|im_end|>\n"
    assert got[6]["text"] == "<|im_start|>unknown\n< |im_end|><|im_end|>\n"
