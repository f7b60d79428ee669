"""Language identification using one unigram model per language over a fixed subword vocabulary.

A text's likelihood under a language is summed over all its segmentations (Kudo, ACL 2018), so each language
effectively has its own tokenisation. Training learns only the piece probabilities and never changes the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_set,
    explode,
    lit,
    lower,
    regexp_replace,
    sort_array,
    when,
)

from switchboard.llm.batches import iter_chunk_slices, split_words, segment_sums
from switchboard.llm.lattice import Segmenter, read_pieces, build_trie_arcs
from switchboard.llm.records import sample_per_class, unwrap_columns, wrap_columns
from switchboard.llm.words import sanitize_text, extract_words
from switchboard.operators.frames import get_shuffle_partitions
from switchboard.session import stage_with_metrics

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 2000
# Probability mass spread uniformly over all pieces, so an unseen piece has the same penalty in every language.
_UNIFORM_SMOOTHING_WEIGHT = 0.01
_CHUNK_BYTES = 16 << 20


def _normalize_text(text: Column) -> Column:
    """Lowercase the text and replace all but letters and marks with spaces. Text with no letters becomes empty."""
    return when(
        text.rlike(r"\p{L}"), regexp_replace(lower(text), r"[^ \p{L}\p{M}]+", " ")
    ).otherwise("")


def _log_likelihoods(
    texts: pa.Array, segmenter: Segmenter, log_probabilities: np.ndarray
) -> np.ndarray:
    """Return log-likelihoods of shape (languages, texts). Pieces never span words, so each distinct word is scored once."""
    words = split_words(texts)
    word_scores = np.zeros((len(log_probabilities), len(words.distinct)), np.float32)
    for word_ids, lattice in segmenter.lattices(words.distinct):
        for scores, piece_log_probs in zip(word_scores, log_probabilities, strict=True):
            scores[word_ids[0] : word_ids[-1] + 1] += np.bincount(
                word_ids - word_ids[0], lattice.log_likelihoods(piece_log_probs)
            )
    return np.array(
        [segment_sums(scores[words.index], words.bounds) for scores in word_scores]
    )


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    pieces: list[bytes]
    log_probabilities: np.ndarray
    """Array of shape (languages, pieces)."""

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the most likely language of each full text as ``lang_pred`` and its posterior as ``score``.

        The prior is uniform, and ties go to the first language in code point order. Texts that are null or have
        no letters get ``und`` with score 0, as do all texts if the model has no languages. Rows are scored
        independently, without a shuffle. Existing columns with those two names are replaced; others are preserved.
        """
        if not self.languages:
            return unwrap_columns(
                wrap_columns(docs, lang_pred=lit(UNDETERMINED), score=lit(0.0)),
                "lang_pred",
                "score",
            )
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (build_trie_arcs(self.pieces), self.log_probabilities)
        )
        labels = [*self.languages, UNDETERMINED]

        @arrow_udf("lang_pred string, score double")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            arcs, log_probabilities = broadcast_model.value
            segmenter = Segmenter(arcs, log_probabilities.shape[1])
            for texts in batches:
                chunks = iter_chunk_slices(texts, _CHUNK_BYTES)
                scores = np.hstack(
                    [
                        _log_likelihoods(texts[chunk], segmenter, log_probabilities)
                        for chunk in chunks
                    ]
                )
                has_letter = pc.binary_length(texts).to_numpy() > 0
                predicted_labels = pa.array(labels).take(
                    np.where(has_letter, scores.argmax(axis=0), len(scores))
                )
                posterior = has_letter / np.exp(scores - scores.max(axis=0)).sum(axis=0)
                yield pa.record_batch(
                    {"lang_pred": predicted_labels, "score": posterior}
                ).to_struct_array()

        predictions = wrap_columns(
            docs, found=predict_language(_normalize_text(sanitize_text()))
        )
        return unwrap_columns(predictions.select("*", "found.*"), "lang_pred", "score")


def _expected_counts(
    word_counts: DataFrame,
    languages: list[str],
    arcs: np.ndarray,
    log_probabilities: np.ndarray,
):
    """Run the E-step. Counts are aggregated per partition, and the driver collects at most one per language and piece."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(
        (arcs, log_probabilities)
    )

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arcs, log_probabilities = broadcast_model.value
        segmenter = Segmenter(arcs, log_probabilities.shape[1])
        counts = np.zeros_like(log_probabilities)
        for batch in batches:
            language_ids = pc.index_in(
                batch["lang"], pa.array(languages, batch["lang"].type)
            ).to_numpy()
            for language_id in np.unique(language_ids):
                language_batch = batch.filter(language_ids == language_id)
                occurrences = language_batch["count"].to_numpy()
                for word_ids, lattice in segmenter.lattices(language_batch["word"]):
                    counts[language_id] += lattice.expected_counts(
                        log_probabilities[language_id], occurrences[word_ids]
                    )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_indices, "uses": counts.flat[flat_indices]})

    piece_counts = (
        word_counts.mapInArrow(count_pieces, "cell bigint, uses double")
        .groupBy("cell")
        .agg(F.sum("uses").alias("uses"))
    )
    flat_indices, counts = (
        column.to_numpy() for column in piece_counts.toArrow().columns
    )
    return np.bincount(flat_indices, counts, log_probabilities.size).reshape(
        log_probabilities.shape
    )


def fit_language_model(
    docs: DataFrame,
    vocabulary_file: str,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    num_iterations: int = 3,
    seed: int = 0,
) -> LanguageModel:
    """Fit piece probabilities for each ``lang`` by expectation maximisation, starting from a uniform distribution.

    ``vocabulary_file`` is a SentencePiece model. At most ``texts_per_language`` distinct texts per language are
    sampled at random and used without truncation. Rows with a null lang and texts without letters are ignored.
    """
    pieces = read_pieces(vocabulary_file)
    sample = sample_per_class(docs, "lang", "text", texts_per_language, seed)
    grouped_words = sample.select(
        "lang", explode(extract_words(_normalize_text(sanitize_text()))).alias("word")
    ).groupBy("lang", "word")
    repartitioned = grouped_words.count().repartition(
        get_shuffle_partitions(docs), "lang", "word"
    )
    word_counts, languages = stage_with_metrics(
        repartitioned, sort_array(collect_set("lang"))
    )
    arcs = build_trie_arcs(pieces)
    log_probabilities = np.full((len(languages), len(pieces)), -np.log(len(pieces)))
    for _ in range(num_iterations if languages else 0):
        counts = _expected_counts(word_counts, languages, arcs, log_probabilities)
        probabilities = counts / counts.sum(axis=1, keepdims=True)
        log_probabilities = np.log(
            (1 - _UNIFORM_SMOOTHING_WEIGHT) * probabilities
            + _UNIFORM_SMOOTHING_WEIGHT / len(pieces)
        )
    return LanguageModel(list(languages), pieces, log_probabilities)
