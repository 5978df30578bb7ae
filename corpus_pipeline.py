"""From raw documents to training tokens: five stages, each over all its predecessor kept.

Every stage but the last returns the columns of ``documents``. Each result is written and
read again, so a stage never recomputes the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludostat.llm import bpe, line_dedup, mixing, near_dedup, toxicity
from ludostat.llm.storage import stored
from ludostat.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that are likelier toxic than not, by the labels of ``labels``."""
    scorer = toxicity.fitted_scorer(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.with_toxicity(docs, scorer, "_toxicity").where("_toxicity < 0.5").select(*docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut boilerplate lines; a document that consists of little else stays whole."""
    cut = line_dedup.without_boilerplate(docs)
    changed = cut.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return changed.select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    dropped = near_dedup.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that the languages reach their target shares of tokens."""
    return mixing.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document as little-endian 32-bit integers: doc_id, n_tokens, ids."""
    return bpe.encode_documents(docs, bpe.tokenizer_file()).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_boilerplate),
    ("near dedup", without_near_duplicates),
    ("mixing", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
