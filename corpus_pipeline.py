"""From raw documents to packed training sequences.

``STAGES`` runs in order; each stage is a function ``(spark, docs, sf_dir)`` that
reads what the one before it kept. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import mixing, packing, quality, queries, secrets, simhash
from changeflow.llm.tables import stored
from changeflow.session import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from all labelled ones. Without labels all stay."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = quality.trained(read_table(spark, sf_dir, "documents"), labels)
    if not weights.any():
        return docs
    scored = quality.with_quality(docs, weights, "_score")
    return scored.filter(F.col("_score") >= queries.QUALITY_THRESHOLD).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs, shingle_words=4, max_bits=4)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their secrets masked, and ``n_chars`` of the new texts."""
    clean = secrets.redacted(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def in_mix_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the order in which their sources meet the target weights."""
    return mixing.in_mix_order(docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces, each with its sequence and offset; sequence numbers follow the mix."""
    return packing.packed_documents(docs, queries.vocabulary("word_bpe_49k.json"), in_order=True)


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each),
    ("secret scans", without_secrets),
    ("source mix", in_mix_order),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing what each one keeps before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
