"""Jobs that run the corpus operators with production parameters on the tables in a data directory.

``documents`` has doc_id, text, lang, source and n_chars; ``labels`` has doc_id and toxic; ``embeddings`` has vec_id,
embedding and label. Each is stored as the Parquet table ``<name>.parquet``.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from switchboard.llm.embedding_duplicates import group_embeddings
from switchboard.llm.language import fit_language_model
from switchboard.llm.licenses import scan_licenses
from switchboard.llm.minhash import SimilarityConfig
from switchboard.llm.mixing import MixPlan, mix_sources
from switchboard.llm.near_duplicates import group_near_duplicates
from switchboard.llm.packing import pack_documents, explode_pieces
from switchboard.llm.pii import replace_entities
from switchboard.llm.quality import quality_report
from switchboard.llm.sharding import write_shards
from switchboard.llm.tokens import get_vocabulary_path
from switchboard.llm.toxicity import fit_toxicity_model
from switchboard.session import get_shared_folder
from switchboard.sources.landing import get_small_file_partition_count
from switchboard.storage import escape_glob, join_path

_log = logging.getLogger(__name__)

SURROGATE_KEY_SETTING = "spark.switchboard.surrogates.secret"
_TRIAL_KEY = b"a published key, for trials only"
_MIN_BYTES_PER_TASK = 1 << 20


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a full table. A single small file is repartitioned across cores so it is not processed by just one task."""
    path = join_path(data_dir, f"{table_name}.parquet")
    df = spark.read.parquet(escape_glob(path))
    num_partitions = get_small_file_partition_count(spark, path, _MIN_BYTES_PER_TASK)
    return df.repartition(num_partitions) if num_partitions > 1 else df


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    return join_path(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Decode the hex surrogate key from the session config, falling back to a public key meant only for trial runs."""
    if secret := spark.conf.get(SURROGATE_KEY_SETTING, None):
        return bytes.fromhex(secret)
    _log.warning(
        "%s is unset, so anyone can test guesses against these surrogates",
        SURROGATE_KEY_SETTING,
    )
    return _TRIAL_KEY


def _is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def plan_production_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with source weights cycling through 5, 2 and 1, a budget of 1.5x the corpus, and at most two epochs."""
    return mix_sources(docs, (5, 2, 1), budget_share=1.5, max_epochs=2)


def pack_production_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece with its token ``ids`` and their checksum."""
    sequences = pack_documents(
        docs,
        get_vocabulary_path("word_bpe_49k.json", tokenizer_dir),
        capacity=4096,
        end_id=2,
    )
    return explode_pieces(sequences).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) as ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "ids",
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Shuffle the documents into eight shards with equal row counts and return a manifest of the written rows."""
    written_docs = write_shards(
        read_corpus_table(spark, data_dir),
        output_dir or new_shared_path(spark, "shards"),
        shards=8,
    )
    return written_docs.selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L as size",
        "crc32(coalesce(text, '')) as text_crc32",
        "'rows' as law",
        "shard",
        "slot",
        "cast(null as int) as grown_shard",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model fitted on the training split of the labels."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~_is_held_out())
    )
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def language_predictions(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict every document's language with models fitted on the training split."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_language_model(
        docs.where(~_is_held_out()),
        get_vocabulary_path("piece_bpe_32k.model", tokenizer_dir),
    )
    predictions = model.predict(docs.select("doc_id", "text"))
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in every document with surrogates and report their positions."""
    pseudonymised = replace_entities(
        read_corpus_table(spark, data_dir).select("doc_id", "text"),
        get_surrogate_key(spark),
    )
    return pseudonymised.selectExpr(
        "doc_id",
        "text",
        "cast(size(surrogates) as bigint) as n_surrogates",
        "surrogates",
    )


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label that are linked by a cosine similarity of at least 0.98."""
    return group_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences and return the position of each piece."""
    return pack_production_pieces(
        read_corpus_table(spark, data_dir), tokenizer_dir
    ).drop("ids")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with the licences detected in its text."""
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id", "license", "dice", "findings"
    )


def mixture_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the production mix uses from each document."""
    return plan_production_mix(
        read_corpus_table(spark, data_dir).select("doc_id", "text", "source")
    ).usage()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and verdicts for every document, using ``source`` as the host."""
    return quality_report(read_corpus_table(spark, data_dir), col("source"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of at least 0.8 over four-word shingles."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir), SimilarityConfig(shingle_words=4)
    )
