"""Toxicity of whole texts: restore disguised words, then score the restored text.

The score is a logistic regression on how often telling words and word beginnings occur.
Which ones tell is decided by a likelihood-ratio test on a bounded sample of labelled
documents; the language model that restores disguised words is counted over all texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludostat.llm.letters import LetterModel
from ludostat.llm.storage import hashed_sample, release_held, stored

# About this many labelled documents are learnt from, chosen by a hash of their id.
LABELLED = 12_000
FEATURES = 1_500
BEGINNINGS = (3, 4, 5, 6)
# Documents of the toxic class that must hold a feature, and the least test statistic.
LEAST_DOCS, LEAST_TEST = 3, 10.0
KNOWN_WORDS = 250_000
_WORD = re.compile(r"[^\W\d_]+")


def _features(word: str) -> list[str]:
    """A word (marked by =) and its beginnings."""
    return ["=" + word, *[word[:n] for n in BEGINNINGS if len(word) > n]]


class Scorer:
    """Scores texts; without weights every text gets the same score."""

    def __init__(self, letters: LetterModel, weights: dict[str, float], bias: float):
        self.letters, self.weights, self.bias = letters, weights, bias
        self._plain: set[str] = set()
        self._telling: dict[str, list[str]] = {}

    def __getstate__(self):
        return self.letters, self.weights, self.bias

    def __setstate__(self, state):
        self.__init__(*state)

    def words(self, text: str | None) -> Counter:
        """Occurrences of each stretch between white space, disguised stretches joined."""
        text = (text or "").lower()
        counts = Counter(text.split())
        counts.update(w for joined in self.letters.joined_letters(text) for w in joined.split())
        return counts

    def features(self, text: str | None) -> Counter:
        """Occurrences of every feature of the restored text."""
        found: Counter = Counter()
        for stretch, n in self.words(text).items():
            for word in _WORD.findall(self.letters.restored_word(stretch)):
                for feature in _features(word):
                    found[feature] += n
        return found

    def telling(self, text: str | None) -> Counter:
        """Occurrences of the features that have a weight."""
        found: Counter = Counter()
        counts = self.words(text)
        if len(self._plain) > KNOWN_WORDS:
            self._plain.clear()
        for stretch in counts.keys() - self._plain:
            own = self._telling.get(stretch)
            if own is None:
                words = _WORD.findall(self.letters.restored_word(stretch))
                own = [f for word in words for f in _features(word) if f in self.weights]
                if not own:
                    self._plain.add(stretch)
                    continue
                if len(self._telling) > KNOWN_WORDS:
                    self._telling.clear()
                self._telling[stretch] = own
            for feature in own:
                found[feature] += counts[stretch]
        return found

    def score(self, text: str | None) -> float:
        total = self.bias + sum(self.weights[f] * math.log1p(n) for f, n in self.telling(text).items())
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, total))))


def _tested(with_toxic: np.ndarray, with_clean: np.ndarray, toxic: int, clean: int) -> np.ndarray:
    """The likelihood-ratio statistic of a feature's presence against the label."""
    every, total = with_toxic + with_clean, toxic + clean
    cells = [
        (with_toxic, every * toxic),
        (with_clean, every * clean),
        (toxic - with_toxic, (total - every) * toxic),
        (clean - with_clean, (total - every) * clean),
    ]
    return 2 * sum(o * np.log(np.maximum(o, 1e-9) * total / np.maximum(e, 1e-9)) for o, e in cells)


def _fit(rows: np.ndarray, labels: np.ndarray, steps: int = 300, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression weights by accelerated gradient descent."""
    some = rows[:2000]
    pace = 1 / (np.linalg.norm(some.T @ some, 2) / max(1, len(some)) / 4 + 1e-3)
    now = ahead = np.zeros(rows.shape[1], np.float32)
    for step in range(steps):
        error = 1 / (1 + np.exp(-np.clip(rows @ ahead, -50, 50))) - labels
        new = ahead - pace * (rows.T @ error / len(rows) + decay * ahead)
        ahead = new + step / (step + 3) * (new - now)
        now = new
    return now


def fitted_scorer(docs: DataFrame, labels: DataFrame) -> Scorer:
    """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    Labels other than 0 and 1 and labels without a document are ignored. Without any toxic
    or any clean example all texts score 0 or 1 alike (0 without labels).
    """
    scorer = Scorer(LetterModel.of(docs), {}, -50.0)
    chosen = hashed_sample(labels.where("toxic in (0, 1)").select("doc_id", "toxic").distinct(), LABELLED, "doc_id")
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled")
    sizes = dict(sample.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Scorer(scorer.letters, {}, 50.0 if toxic else -50.0)

    def presence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = [Counter(), Counter()]
            for text, label in zip(batch["text"], batch["toxic"], strict=True):
                held[label].update(scorer.features(text).keys())
            names = list(held[1])
            yield pd.DataFrame({"feature": names, "toxic": [held[1][f] for f in names], "clean": [held[0][f] for f in names]})
            names = [f for f in held[0] if f not in held[1]]
            yield pd.DataFrame({"feature": names, "toxic": 0, "clean": [held[0][f] for f in names]})

    counted = (
        sample.mapInPandas(presence, "feature string, toxic long, clean long")
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= LEAST_DOCS) & (F.col("toxic") * clean > F.col("clean") * (2 * toxic)))
        .orderBy(F.desc(F.col("toxic") / toxic - F.col("clean") / clean), "feature")
        .limit(10 * FEATURES)
        .toPandas()
    )
    counted["test"] = _tested(counted["toxic"].to_numpy(float), counted["clean"].to_numpy(float), toxic, clean)
    names = counted[counted["test"] >= LEAST_TEST].sort_values(["test", "feature"], ascending=[False, True])["feature"][:FEATURES].tolist()
    at = {name: i for i, name in enumerate(names)}
    telling = Scorer(scorer.letters, dict.fromkeys(names, 0.0), 0.0)

    def occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [telling.telling(text) for text in batch["text"]]
            yield pd.DataFrame(
                {"toxic": batch["toxic"], "at": [[at[f] for f in x] for x in found], "n": [list(x.values()) for x in found]}
            )

    collected = sample.mapInPandas(occurrences, "toxic int, at array<int>, n array<int>").toPandas()
    rows = np.zeros((len(collected), len(names) + 1), np.float32)
    rows[:, -1] = 1
    for row, where, n in zip(rows, collected["at"], collected["n"], strict=True):
        row[np.asarray(where, int)] = np.log1p(np.asarray(n, float))
    weights = _fit(rows, collected["toxic"].to_numpy(np.float32))
    return Scorer(scorer.letters, dict(zip(names, weights[:-1].tolist(), strict=True)), float(weights[-1]))


def with_toxicity(docs: DataFrame, scorer: Scorer, name: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic; null and empty texts are scored too."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_held()
        own = shared.value
        for batch in texts:
            yield pa.array([own.score(text.as_py()) for text in batch], pa.float64())

    return docs.withColumn(name, score(F.col("text").cast("string")))
