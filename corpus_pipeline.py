"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the data directory. Every stage except the last
preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from switchboard.llm.jobs import (
    new_shared_path,
    plan_production_mix,
    pack_production_pieces,
    read_corpus_table,
    get_surrogate_key,
)
from switchboard.llm.near_duplicates import drop_near_duplicates
from switchboard.llm.pii import replace_entities
from switchboard.llm.quality import filter_quality_documents
from switchboard.llm.records import unwrap_columns, wrap_columns
from switchboard.sinks.tables import read_table
from switchboard.storage import join_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and drop any source in which most documents fail these checks."""
    return filter_quality_documents(docs, col("source"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with surrogate values and update ``n_chars``."""
    masked_df = replace_entities(
        wrap_columns(docs, text=col("text"), n_chars=col("n_chars")),
        get_surrogate_key(spark),
    )
    n_chars = when(size("surrogates") > 0, length("text")).otherwise(col("n_chars"))
    return unwrap_columns(masked_df.withColumn("n_chars", n_chars), "text", "n_chars")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in production mix order. A document sampled twice appears twice."""
    return plan_production_mix(docs).documents()


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed sequence piece, with its token ids. ``copy`` distinguishes repeats of a document."""
    return pack_production_pieces(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("pii", replace_personal_data),
    ("mixing", mix_by_source),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in the data directory and return the final output.

    Each stage's output is written to ``<output_dir>/<stage>``, which must not exist yet, and read back by the next
    stage. ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    base_dir = output_dir or new_shared_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, transform in STAGES:
        stage_df = transform(spark, docs, sf_dir)
        path = join_path(base_dir, name)
        stage_df.write.parquet(path, compression="zstd")
        docs = read_table(spark, path, stage_df.schema)
    return docs
