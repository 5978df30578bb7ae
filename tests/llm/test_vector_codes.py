"""Vector codes, against a search of every codebook entry in plain whole numbers."""

from math import floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludostat.llm import vector_codes

COLUMNS = "vec_id long, embedding array<float>, label int, code int"


def plain_codes(rows, parts=16, size=64, rounds=2):
    """Codebooks, and per vector its code and error, of equally long vectors in vec_id order."""
    width = len(rows[0]) // parts
    cut = [[tuple(floor(256 * x) for x in row[p * width : (p + 1) * width]) for p in range(parts)] for row in rows]
    books = [[row[p] for row in cut[:size]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for row in cut:
                own[nearest(row[p], book)[1]].append(row[p])
            books[p] = [tuple(sum(x) // len(found) for x in zip(*found, strict=True)) if found else e for e, found in zip(book, own, strict=True)]
    coded = [[nearest(row[p], books[p]) for p in range(parts)] for row in cut]
    return books, [(bytes(i for _, i in c), sum(d for d, _ in c)) for c in coded]


def test_orchard_search_equals_trying_all():
    rng = np.random.default_rng(2)
    for size, spread in ((1, 5), (2, 1), (64, 3), (64, 200), (200, 30)):
        # Few distinct values give many entries at equal distances, and equal entries.
        entries, points = rng.integers(-spread, spread + 1, (size, 4)), rng.integers(-2 * spread, 2 * spread + 1, (3000, 4))
        gaps = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
        best, distance = vector_codes.Orchard(entries).nearest(points)
        assert np.array_equal(best, gaps.argmin(axis=1)) and np.array_equal(distance, gaps.min(axis=1))


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((9, 32)).astype(np.float32)
    rows = [*(centres[rng.integers(0, 9, 700)] + np.float32(0.1) * rng.standard_normal((700, 32)).astype(np.float32)), *[centres[0]] * 300, centres[0] * 0]
    return [[float(x) for x in row] for row in rows]


def test_codes_equal_a_plain_search(spark, vectors):
    odd = [None, [], [None] * 32, [float("nan")] * 32, [float("inf")] + [0.0] * 31]
    labels = [None if i % 3 else i % 7 for i in range(len(vectors))]
    rows = [(i, v, labels[i], 0) for i, v in enumerate(vectors)] + [(-1 - i, v, 1, 0) for i, v in enumerate(odd)] + [(9000, [1.0, 2.0], 5, 0)]
    df = spark.createDataFrame(rows, COLUMNS).repartition(5)
    books = vector_codes.fitted_codebooks(df)
    codes = vector_codes.coded_vectors(df, books).persist()
    got = {r["vec_id"]: r for r in vector_codes.with_label_error(codes).collect()}
    plain, expected = plain_codes(vectors)
    assert books.text() == ",".join(str(x) for book in plain for entry in book for x in entry)
    assert set(got) == {*range(len(vectors)), 9000} and got[9000]["code"] is None and got[9000]["error"] is None
    sums = {}
    for label, (_, error) in zip(labels, expected, strict=True):
        sums[label] = sums.get(label, 0) + error
    for i, (code, error) in enumerate(expected):
        assert (bytes(got[i]["code"]), got[i]["error"], got[i]["label_error"]) == (code, error, sums[labels[i]])
    restored = {r["vec_id"]: r["embedding"] for r in vector_codes.decoded_vectors(codes, books).collect()}
    lost = sum(np.abs(np.array(restored[i]) - vectors[i]).mean() for i in range(700)) / 700
    assert set(restored) == set(range(len(vectors))) and lost < 0.1


def test_few_short_and_large_vectors(spark):
    rows = [(None, [1e30, -1e30, 0.5], None, 0), (3, [0.0, 0.0, 0.0], None, 0), (3, [0.0, 0.0, 0.0], None, 0)]
    df = spark.createDataFrame(rows, COLUMNS)
    codes = vector_codes.coded_vectors(df, vector_codes.fitted_codebooks(df))
    assert [r["error"] for r in codes.collect()] == [0, 0, 0]
    none = df.where("vec_id > 3")
    assert vector_codes.fitted_codebooks(none) is None and vector_codes.with_label_error(vector_codes.coded_vectors(none, None)).count() == 0
    assert codes.select(F.length("code")).first()[0] == 16
