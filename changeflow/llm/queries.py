"""One job per corpus operator: ``(spark, tables_folder) -> DataFrame`` over whole tables.

Vocabulary files are looked for in the folder named by the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import (
    language, language_model, mixing, nearest, packing, quality, search, secrets, simhash, substrings, tokens,
)
from changeflow.llm.secret_rules import BASE_RULES
from changeflow.session import read_table

QUALITY_THRESHOLD = 0.7
TOKEN_LIMIT = 1024


def vocabulary(name: str) -> str:
    """The text of vocabulary file ``name`` in ``TOKENIZER_DIR``."""
    return tokens.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents tokenized and packed into sequences of 4096 tokens, a row per piece."""
    places = packing.packed_documents(read_table(spark, base, "documents"), vocabulary("word_bpe_49k.json"))
    return places.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, base, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = secrets.with_secrets(read_table(spark, base, "documents").select("doc_id", "text"))
    kinds = [r.kind for r in BASE_RULES]
    spans = F.col("secrets")
    found_kinds = F.transform(spans, lambda s: s["kind"])
    counts = [F.size(F.filter(found_kinds, F.lit(k).__eq__)).cast("long").alias(f"n_{k}") for k in kinds]
    basic = F.filter(spans, lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id", *counts, F.sha2(secrets.spans_text(basic), 256).alias("base_sha256"), secrets.spans_text(spans).alias("spans"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five vectors of highest inner product for every fiftieth vector."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", nearest.grid_vector(F.col("embedding")).alias("vector"))
    return nearest.nearest(vectors, F.col("vec_id") % 50 == 0, k=5)


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Words removed from every document because an earlier one holds the same 13 in a row."""
    kept = substrings.repeated_passages(read_table(spark, base, "documents"), length=13)
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return kept.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"), "repeats")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, learned from four of five folds."""
    documents = read_table(spark, base, "documents")
    model = language.trained(documents.filter(_fold(5) != 0))
    return language.with_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_spans")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """The block and slot of every document in a mix of its sources."""
    return mixing.mixed(read_table(spark, base, "documents")).select("doc_id", "source", "mix_block", "mix_slot")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learned from three of four folds."""
    documents = read_table(spark, base, "documents")
    labels = read_table(spark, base, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = quality.trained(documents, labels.filter(_fold(4) != 2))
    scored = quality.with_quality(documents.select("doc_id", "text"), weights, "score")
    return scored.select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    counts = tokens.token_counts(read_table(spark, base, "documents"), vocabulary("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def text_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability of every document under a language model learned from six of seven folds."""
    documents = read_table(spark, base, "documents")
    model = language_model.trained(documents.filter(_fold(7) != 2))
    return language_model.scores(documents, model).select(
        "doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by its words."""
    return search.ranked(read_table(spark, base, "benchmark"), read_table(spark, base, "documents"), top=20)
