"""Document operators against brute force, exact round trips and made-up odd rows."""

import hashlib
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ludostat.llm import bpe, line_dedup, mixing, near_dedup, token_store, toxicity
from ludostat.llm.letters import SIZE, LetterModel, trigram_counts
from ludostat.llm.shingles import shingle_sets
from ludostat.llm.storage import scratch_path

DOCS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(bpe.tokenizer_file())


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=60) | st.text("abehilnorst' .,!\n<|>endoftx1é", max_size=80))
@example(text="a\x1fb \x00\x7f, \x1f")
@pytest.mark.parametrize("kind", [bpe.TrieEncoder, bpe.LibraryEncoder])
def test_encoders_equal_the_library(library, kind, text):
    ids = library.encode(text, add_special_tokens=False).ids
    enc = bpe.encoder(bpe.tokenizer_file(), kind)
    found = enc.encode_batch([text])[0]
    assert np.frombuffer(found, "<u4").tolist() == ids
    assert enc.decode(found) == library.decode(ids, skip_special_tokens=False)


def test_hashing_many_texts_takes_little_memory(words):
    texts = [words(seed, 4000) for seed in range(100)]
    shingle_sets(texts[:1])
    tracemalloc.start()
    try:
        sizes = [len(s) for s in shingle_sets(texts)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sizes == [3996] * 100 and peak < 12e6


def test_encoded_documents(spark, library, words):
    texts = [None, "", "a<|endoftext|>b", "x" * 20_000, words(1, 3000), words(1, 3000)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS).withColumn("ids", F.lit(1))
    got = {r["doc_id"]: r for r in bpe.encode_documents(docs, bpe.tokenizer_file()).collect()}
    for i, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()
        assert got[i]["n_tokens"] == len(ids) // 4 and got[i]["ids_sha256"] == hashlib.sha256(ids).hexdigest()
    assert bpe.encode_documents(docs.limit(0), bpe.tokenizer_file()).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 2**16) | st.integers(0, 2**64 - 1), max_size=200))
def test_packed_words_round_trip(ids):
    words, wide = token_store.pack(np.array(ids, np.uint64))
    assert token_store.unpack(words, wide).tolist() == ids


def test_stored_tokens(spark, words):
    texts = {5: "b", 2: None, 9: words(2, 40_000), 7: "", 3: "a b c", None: "left out"}
    docs = spark.createDataFrame([(i, t, None, None) for i, t in texts.items()], DOCS)
    path = scratch_path(spark, "tokens")
    token_store.write_tokens(docs, bpe.tokenizer_file(), path)
    got = {r["doc_id"]: r for r in token_store.with_checksum(token_store.read_tokens(spark, path)).collect()}
    start = 0
    for i in (2, 3, 5, 7, 9):
        ids = bpe.encoder(bpe.tokenizer_file()).encode_batch([texts[i]])[0] + b"\1\0\0\0"
        assert tuple(got[i]) == (i, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert len(got) == 5


def _shingles(text):
    words = [w for w in re.split(r"[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")) if w]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("aB \n\té\xa0", max_size=60), max_size=6))
def test_shingle_sets(texts):
    assert [len(s) for s in shingle_sets(texts)] == [len(_shingles(t)) for t in texts]


def test_near_duplicates_equal_brute_force(spark, words):
    texts = [None, "", "  ", "one two", "ONE two", "one two three"]
    for group in range(4):
        base = words(group, 200).split()
        texts += [" ".join(base)] * 3
        for k in range(25):
            copy = list(base)
            for at in range(k % 8):
                copy[at * 23 + k] = f"changed{k}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS).withColumn("node", F.lit(0))
    sets, group = [_shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a & b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r["doc_id"]: tuple(r)[1:] for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


def test_copies_of_copies_join_their_original(spark, words):
    # Invented texts: an original amid its copies, each edited on its own and copied again.
    def edited(text, name):
        at = random.Random(name)
        text = list(text)
        for k in at.sample(range(0, 400, 10), 7):
            text[k + 5] = f"{name}x{k}"
        return text

    original = words(7, 400).split()
    copies = [edited(original, f"c{i}") for i in range(240)]
    again = [edited(copies[i], f"c{i}d") for i in range(40)]
    texts = [" ".join(t) for t in again + copies[:120] + [original] + copies[120:]]
    sets = [_shingles(t) for t in texts]
    overlap = lambda i, j: len(sets[i] & sets[j]) / len(sets[i] | sets[j])
    assert overlap(40, 160) > 0.75 > overlap(0, 160) and overlap(40, 41) < 0.75 < overlap(0, 40)
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    assert {r["component_id"] for r in near_dedup.near_duplicates(docs).collect()} == {0}


def test_boilerplate_is_relative_to_the_source(spark):
    rows = [(i, f"menu\nstory {i}\nmenu", None, "a") for i in range(10)]
    rows += [(i, "menu\nonly here" if i == 10 else f"text {i}", None, "b") for i in range(10, 40)]
    rows += [(40, None, None, "a"), (41, "menu", None, None), (42, "", None, "b")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("boilerplate", F.lit("kept"))
    got = {r["doc_id"]: r for r in line_dedup.without_boilerplate(docs).collect()}
    assert got[3]["text"] == "story 3" and (got[3]["n_lines"], got[3]["n_dropped"]) == (3, 2)
    assert got[10]["text"] == "menu\nonly here" and got[41]["text"] == "menu"
    assert got[40]["text"] is None and got[42]["text"] == "" and got[3]["boilerplate"] == "kept"


def test_copied_pages_keep_their_text(spark):
    # Invented pages: one text copied exactly, one copied with a changed last line, and a menu.
    story = "\n".join(f"a long line of the story, number {k}" for k in range(20))
    rows = [(i, f"menu\n{story}", None, "a") for i in range(10)]
    rows += [(10 + i, f"menu\nother page {i}", None, "a") for i in range(20)]
    rows += [(30 + i, f"{story}\n{i}", None, "b") for i in range(10)]
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[0] == got[9] == story and got[10] == "other page 0"
    assert got[30] == f"{story}\n0"


def test_near_copies_keep_their_text(spark, words):
    """Invented pages: copies that each change a fifth of the lines, among others with the same menu."""
    lines = [words(k, 9) for k in range(20)]
    copies = [[line if (k + i) % 5 else words(100 * i + k, 9) for k, line in enumerate(lines)] for i in range(10)]
    others = [[words(10_000 + 10 * i + k, 9) for k in range(5)] for i in range(40)]
    rows = [(i, "\n".join(["menu", *page]), None, "a") for i, page in enumerate(copies + others)]
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: "\n".join(page) for i, page in enumerate(copies + others)}


@pytest.mark.parametrize("pages", [60, 400])
def test_one_more_page_never_brings_a_line_back(spark, pages):
    """Invented lines, the k-th on k pages of one host: from some k on, all are cut."""
    rows = [(i, "\n".join([f"a text of its own {i} " * 20] + [f"line {k}" for k in range(60) if i < k]), None, "a") for i in range(pages)]
    first = line_dedup.without_boilerplate(spark.createDataFrame(rows, DOCS)).where("doc_id = 0").first()["text"]
    left = [k for k in range(60) if f"line {k}" in first.split("\n")]
    assert left == list(range(1, len(left) + 1)) and 0.05 * pages <= left[-1] < 0.15 * pages


def test_no_pages_and_long_pages(spark):
    empty = spark.createDataFrame([], DOCS)
    assert line_dedup.without_boilerplate(empty).isEmpty()
    # Made up for the test: one page of 200,000 lines.
    long = "\n".join(["menu", *map(str, range(200_000))])
    rows = [(i, f"menu\npage {i}", None, "a") for i in range(5)] + [(5, long, None, "a")]
    got = {r["doc_id"]: r["n_dropped"] for r in line_dedup.without_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == dict.fromkeys(range(6), 1)


def test_small_sites_lose_their_menu(spark):
    rows = [(i, f"menu\npage {i}" + "\nshared" * (i < 2), None, "a") for i in range(4)] + [(4, "menu\nsingle page", None, "b")]
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {0: "page 0\nshared", 1: "page 1\nshared", 2: "page 2", 3: "page 3", 4: "menu\nsingle page"}


def test_mixing_reaches_the_targets(spark):
    # Two invented languages, one text in both, and rows without text or label.
    rows = [(i, "aba cad aba " * 20, "x", None) for i in range(60)] + [(60 + i, "zuz yoy wuw " * 20, "y", None) for i in range(20)]
    docs = spark.createDataFrame([*rows, (80, "aba zuz " * 30, None, None), (81, None, "x", None), (82, "", "y", None)], DOCS)
    rates = mixing.document_rates(docs, {"x": 0.5, "y": 0.5}).cache()
    assert rates.count() == 83 and rates.where("rate < 0 or rate is null").count() == 0
    total = rates.select(*[F.sum(F.col("posterior")[d] * F.col("n_tokens") * F.col("rate")) for d in "xy"]).first()
    assert abs(total[0] / (total[0] + total[1]) - 0.5) < 0.01
    assert mixing.mixed_documents(docs, {"x": 0.5, "y": 0.5}).columns == docs.columns
    assert mixing.document_rates(docs.limit(0)).count() == 0


def test_disguised_insults_are_found(spark, words):
    # Mild invented insults, plain in the examples and disguised in the texts to judge.
    bad = ["blockhead", "dimwit", "nitwit"]
    texts = [words(i, 40) + (f" you {bad[i // 3 % 3]} {bad[(i // 3 + 1) % 3]}" if i % 3 == 0 else "") for i in range(240)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)] + [(999, 1), (1, None)], "doc_id long, toxic int")
    scorer = toxicity.fitted_scorer(docs, labels)
    new = [words(900, 40), words(901, 40) + " d1mw1t n1tw1t", words(902, 40) + " b l o c k h e a d dimwiiiit", "", None]
    frame = spark.createDataFrame(list(enumerate(new)), "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.with_toxicity(frame, scorer).collect()}
    assert [scores[i] >= 0.5 for i in range(5)] == [False, True, True, False, False]
    assert toxicity.fitted_scorer(docs, labels.limit(0)).score("dimwit") < 0.5


def test_letters_are_counted_over_all_texts(spark):
    docs = spark.createDataFrame([("ab",), ("Ab, ab",), (None,)], "text string")
    counts = {r["code"]: r["n"] for r in trigram_counts(docs).collect()}
    assert counts[0 * SIZE * SIZE + 1 * SIZE + 2] == 3
    table = np.zeros(SIZE**3)
    table[list(counts)] = list(counts.values())
    assert LetterModel(table).restored_word("@b") == "ab"
