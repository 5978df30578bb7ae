"""The training-data jobs over a folder of tables (``<root>/<table>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludostat.llm import bpe, chat, embedding_join, line_dedup, mixing, near_dedup, neighbours, secrets, token_store, toxicity, url_filter, vector_codes
from ludostat.llm.storage import scratch_path, stored
from ludostat.sources.tables import read_table

# One labelled document in so many is held out of training.
FOLDS = 5
# One vector in so many is a query.
QUERY_EVERY = 20


def _held_out(doc_id: str = "doc_id"):
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic is each document? Learnt from labels outside the held-out fold."""
    docs = read_table(spark, root, "documents")
    scorer = toxicity.fitted_scorer(docs, read_table(spark, root, "labels").where(~_held_out()))
    return toxicity.with_toxicity(docs.select("doc_id", "text"), scorer).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with a byte-pair vocabulary and decode it again."""
    encoded = bpe.encode_documents(read_table(spark, root, "documents"), bpe.tokenizer_file())
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Which embeddings are near-duplicates of each other?"""
    return embedding_join.similar_vectors(read_table(spark, root, "embeddings"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids in doc_id order and read them back."""
    path = scratch_path(spark, "tokens")
    token_store.write_tokens(read_table(spark, root, "documents"), bpe.tokenizer_file(), path)
    return token_store.with_checksum(token_store.read_tokens(spark, path))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Cut the lines that a source repeats on many of its documents."""
    cleaned = line_dedup.without_boilerplate(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "source", "n_lines", "n_dropped", "text")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages may be crawled, by rule or by a model of the rules?"""
    return url_filter.judged_urls(read_table(spark, root, "pages"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near-duplicates of each other, and which one of each group stays?"""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"))


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Logged conversations as training text, without snapshots of longer ones."""
    return chat.rendered_conversations(read_table(spark, root, "conversations"))


def mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often should each document appear for the languages to reach their target shares?"""
    return mixing.document_rates(read_table(spark, root, "documents"))


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as a code of 16 bytes, with what the code loses per vector and per label."""
    vectors = read_table(spark, root, "embeddings")
    codebooks = vector_codes.fitted_codebooks(vectors)
    coded = vector_codes.with_label_error(stored(vector_codes.coded_vectors(vectors, codebooks), "codes"))
    text = codebooks.text() if codebooks else ""
    return coded.select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.sha2(F.lit(text), 256).alias("codebooks_sha256")
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where does each document hold passwords, tokens or keys?"""
    found = secrets.with_secrets(read_table(spark, root, "documents"))
    by_pattern = F.filter("secrets", lambda s: s["kind"].isin(*secrets.PATTERN_KINDS))
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(secrets, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in secrets.PATTERN_KINDS],
        F.sha2(secrets.spans_text(by_pattern), 256).alias("base_sha256"),
        secrets.spans_text(F.col("secrets")).alias("spans"),
    )
