"""Toxicity classifier: a linear softmax layer over mean-pooled character n-gram embeddings.

Both are trained jointly, as in Joulin et al. (EACL 2017) and Bojanowski et al. (TACL 2017). There are no word-level
embeddings, so an unseen misspelling still shares most of its embeddings with the intended word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, lit, xxhash64

from switchboard.llm.batches import (
    sizes_to_offsets,
    iter_chunk_slices,
    concat_ranges,
    slice_by_size,
    split_words,
    utf8_bytes,
)
from switchboard.llm.records import sample_per_class, unwrap_columns, wrap_columns
from switchboard.llm.words import sanitize_text
from switchboard.operators.frames import get_shuffle_partitions
from switchboard.operators.joins import LookupTable
from switchboard.session import stage_with_metrics

EXAMPLES_PER_CLASS = 5000
PASSAGE_WORDS = 256
_SUBWORD_LENGTHS = range(3, 7)
_BUCKET_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION = "!\"#%&'()*,-./:;<>?[]^_`{|}~¡«»¿–—‘’“”„…"
# Every mean includes this many zero vectors, so that a single n-gram cannot dominate the score of a short text.
_PADDING = 100
_FALSE_DISCOVERY_RATE = 0.01
_TRAINING_STEPS = 200
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-6
_BATCH_BYTES = 1 << 18


def _hash_subwords(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of word index and hash bucket, with one entry per character n-gram of ``<word>``."""
    normalized = pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION).cast(pa.string())
    for span in iter_chunk_slices(normalized, _BATCH_BYTES):
        delimited = pc.binary_join_element_wise("<", normalized[span], ">", "")
        code_points = np.frombuffer(
            utf8_bytes(delimited)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        word_idx = np.repeat(
            np.arange(span.start, span.stop), pc.utf8_length(delimited).to_numpy()
        )
        hashes = (code_points + np.uint64(1)) * _HASH_MULTIPLIER
        for length in range(2, _SUBWORD_LENGTHS.stop):
            hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_MULTIPLIER
            if length in _SUBWORD_LENGTHS:
                within_word = np.flatnonzero(
                    word_idx[: len(hashes)] == word_idx[length - 1 :]
                )
                yield word_idx[within_word], (
                    hashes[within_word] >> np.uint64(64 - _BUCKET_BITS)
                ).astype(np.int64)


def _count_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return subword counts as parallel arrays of text index, bucket and count, sorted by text and bucket."""
    words = split_words(texts)
    if not len(words.index):
        return (np.zeros(0, np.int64),) * 3
    word_idx, bucket = map(
        np.concatenate, zip(*_hash_subwords(words.distinct), strict=True)
    )
    sizes = np.bincount(word_idx, minlength=len(words.distinct))
    bucket = bucket[np.argsort(word_idx, kind="stable")]
    text_idx = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    text_word_keys, word_counts = np.unique(
        text_idx * len(sizes) + words.index, return_counts=True
    )
    text_idx, word_idx = np.divmod(text_word_keys, len(sizes))
    text_bucket_keys = (np.repeat(text_idx, sizes[word_idx]) << _BUCKET_BITS) | bucket[
        concat_ranges(sizes_to_offsets(sizes)[word_idx], sizes[word_idx])
    ]
    unique_keys, inverse = np.unique(text_bucket_keys, return_inverse=True)
    return *np.divmod(unique_keys, 1 << _BUCKET_BITS), np.bincount(
        inverse, np.repeat(word_counts, sizes[word_idx])
    )


def _iter_subword_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for span in iter_chunk_slices(batch["text"], _BATCH_BYTES):
            yield batch[span], *_count_subwords(batch["text"][span])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class ToxicityModel:
    buckets: np.ndarray
    """Hash buckets of the subwords that have an embedding. All others map to the zero vector."""
    vectors: np.ndarray
    weights: np.ndarray
    """Softmax weights of shape (dimensions, 2)."""
    bias: np.ndarray

    def score(self, docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
        """Add a ``score`` column with the probability that each full text is toxic.

        A text longer than ``passage_words`` gets the maximum score over sliding windows of that many words, so
        length cannot dilute toxic content. Null text is treated as empty: its mean embedding is zero, and its score
        depends only on the bias. Rows are scored independently with no shuffle, so identical texts get the same
        score. An existing ``score`` column is overwritten; other columns are preserved.
        """

        @arrow_udf("double")
        def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # The logits are linear in the mean, so each embedding can be reduced up front to its toxic logit margin.
            bucket_margins = np.zeros(1 << _BUCKET_BITS, np.float32)
            bucket_margins[self.buckets] = self.vectors @ (
                self.weights[:, 1] - self.weights[:, 0]
            )
            for texts in batches:
                text_margins = np.concatenate(
                    [
                        _max_window_means(texts[span], bucket_margins, passage_words)
                        for span in iter_chunk_slices(texts)
                    ]
                )
                yield pa.array(
                    _softmax(np.outer(text_margins, [0, 1]) + self.bias)[:, 1]
                )

        return unwrap_columns(
            wrap_columns(docs, score=predict_probability(sanitize_text())), "score"
        )


def _max_window_means(
    texts: pa.Array, bucket_values: np.ndarray, width: int
) -> np.ndarray:
    """Return each text's maximum mean subword value over windows of ``width`` words. A shorter text is one window."""
    words = split_words(texts)
    totals, sizes = np.zeros((2, len(words.distinct)))
    for word_idx, bucket in _hash_subwords(words.distinct):
        totals += np.bincount(word_idx, bucket_values[bucket], len(totals))
        sizes += np.bincount(word_idx, minlength=len(sizes))

    def sum_windows(word_values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, word_values).cumsum()
        window_size = min(width, len(word_values))
        return prefix_sums[window_size:] - prefix_sums[: len(prefix_sums) - window_size]

    word_indices_by_text = np.split(words.index, words.bounds[1:-1])
    return np.array(
        [
            (
                sum_windows(totals[indices]) / (sum_windows(sizes[indices]) + _PADDING)
            ).max()
            for indices in word_indices_by_text
        ]
    )


def _select_significant_subwords(
    examples: DataFrame, num_clean: int, num_toxic: int
) -> np.ndarray:
    """Select subwords associated with the label, using a G-test with Benjamini-Hochberg FDR control.

    The remaining subwords far outnumber the examples, so embedding them would only cause overfitting.
    """

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, text_idx, bucket, _ in _iter_subword_counts(batches):
            unique_buckets, inverse, doc_counts = np.unique(
                bucket, return_inverse=True, return_counts=True
            )
            toxic_counts = np.bincount(
                inverse, batch["label"].to_numpy()[text_idx]
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "bucket": unique_buckets,
                    "clean": doc_counts - toxic_counts,
                    "toxic": toxic_counts,
                }
            )

    def log_likelihood_sql(*cells: str) -> str:
        return " + ".join(
            f"({cell}) * ln(greatest({cell}, 1) / greatest({' + '.join(cells)}, 1))"
            for cell in cells
        )

    conditional_log_likelihood = f"{log_likelihood_sql('clean', 'toxic')} + {log_likelihood_sql(f'{num_clean} - clean', f'{num_toxic} - toxic')}"
    counts = examples.mapInArrow(
        count_document_frequencies, "bucket bigint, clean bigint, toxic bigint"
    ).groupBy("bucket")
    g_statistics, num_tests = stage_with_metrics(
        counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where("clean + toxic > 2")
        .selectExpr(
            "bucket",
            f"2 * ({conditional_log_likelihood} - ({log_likelihood_sql(str(num_clean), str(num_toxic))})) as g",
        ),
        F.count("*"),
    )
    # Prefilter with the loosest p-value threshold: that of the last rank, which equals the false discovery rate.
    min_g = NormalDist().inv_cdf(_FALSE_DISCOVERY_RATE / 2) ** 2
    candidates = (
        g_statistics.where(col("g") >= min_g)
        .toArrow()
        .sort_by([("g", "descending"), ("bucket", "ascending")])
    )
    p_values = (math.erfc(math.sqrt(g / 2)) for g in candidates["g"].to_numpy())
    significant_ranks = (
        rank
        for rank, p_value in enumerate(p_values, 1)
        if p_value <= _FALSE_DISCOVERY_RATE * rank / num_tests
    )
    return np.sort(candidates["bucket"].to_numpy()[: max(significant_ranks, default=0)])


def _compute_subword_frequencies(examples: DataFrame, buckets: np.ndarray) -> pa.Table:
    """Collect each example's label, its indices into ``buckets`` and their frequencies relative to all its subwords."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text_idx, bucket, count in _iter_subword_counts(batches):
            frequencies = count / (np.bincount(text_idx, count)[text_idx] + _PADDING)
            is_selected = np.isin(bucket, buckets)
            offsets = pa.array(
                sizes_to_offsets(
                    np.bincount(text_idx[is_selected], minlength=len(batch))
                ),
                pa.int32(),
            )
            feature_idx = pa.ListArray.from_arrays(
                offsets, np.searchsorted(buckets, bucket[is_selected]).astype(np.int32)
            )
            feature_values = pa.ListArray.from_arrays(
                offsets, frequencies[is_selected].astype(np.float32)
            )
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "label": batch["label"],
                    "held": feature_idx,
                    "shares": feature_values,
                }
            )

    schema = "draw bigint, label int, held array<int>, shares array<float>"
    return examples.mapInArrow(encode, schema).toArrow().sort_by("draw")


def _train(
    examples: pa.Table,
    class_weights: np.ndarray,
    buckets: np.ndarray,
    dimensions: int,
    seed: int,
):
    """Jointly fit the embeddings, softmax weights and bias by minimising weighted cross-entropy with minibatch Adam."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (len(buckets), dimensions))
    weights = rng.normal(0, 0.1, (dimensions, 2))
    parameters = [vectors, weights, bias := np.zeros(2)]
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    batch_slices = list(
        slice_by_size(pc.list_value_length(examples["held"]).to_numpy() + 1, 1 << 18)
    )
    num_steps = max(_TRAINING_STEPS, 10 * len(batch_slices))
    for step in range(1, num_steps + 1):
        batch = examples[batch_slices[step % len(batch_slices)]]
        labels, text_idx = (
            batch["label"].to_numpy(),
            pc.list_parent_indices(batch["held"]).to_numpy(),
        )
        feature_idx, feature_values = (
            pc.list_flatten(batch[name]).to_numpy() for name in ("held", "shares")
        )
        logits = np.stack(
            [
                np.bincount(
                    text_idx, feature_values * class_logits[feature_idx], len(labels)
                )
                for class_logits in (vectors @ weights).T
            ],
            1,
        )
        logit_grads = (
            (_softmax(logits + bias) - np.eye(2)[labels])
            * class_weights[labels, None]
            * len(batch_slices)
        )
        subword_grads = np.stack(
            [
                np.bincount(
                    feature_idx, feature_values * class_grads[text_idx], len(buckets)
                )
                for class_grads in logit_grads.T
            ],
            1,
        )
        gradients = [
            subword_grads @ weights.T + _WEIGHT_DECAY * vectors,
            vectors.T @ subword_grads + _WEIGHT_DECAY * weights,
            logit_grads.sum(axis=0),
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / num_steps)
            * math.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-12)
    return ToxicityModel(buckets, vectors, weights, bias)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = EXAMPLES_PER_CLASS,
    dimensions: int = 16,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the full text of the ``docs`` labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Up to ``examples_per_class`` documents are sampled per class and reweighted to the original class distribution.
    Every discriminative subword gets an embedding, so model size is bounded only by the number of hash buckets.
    Subword frequencies are computed on the executors, and only those features are collected to the driver.

    A document with multiple labels is toxic if any label is; null labels and ids are ignored. Identical texts are
    deduplicated, and the lexicographically smallest text is used for a duplicate doc_id. If either class has no
    examples, every text is scored with the smoothed fraction of toxic labels, or 0.5 if there are no labels.
    """
    doc_labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy(
        "doc_id"
    )
    class_count_exprs = [count_if(col("label") == label) for label in (0, 1)]
    doc_labels, *label_counts = stage_with_metrics(
        doc_labels.agg(F.max("toxic").cast("int").alias("label")), *class_count_exprs
    )
    sampled_labels = LookupTable.of(
        sample_per_class(doc_labels, "label", "doc_id", examples_per_class, seed)
    )
    texts = sampled_labels.join_to(
        docs.select("doc_id", sanitize_text().alias("text")), ["doc_id"]
    )
    examples, *sample_counts = stage_with_metrics(
        texts.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("label", "text", xxhash64(lit(seed), "label", "text").alias("draw"))
        .distinct()
        .repartition(get_shuffle_partitions(docs), "draw"),
        *class_count_exprs,
    )
    if not all(sample_counts):
        empty_parameters = (
            np.zeros(0, np.int64),
            np.zeros((0, dimensions)),
            np.zeros((dimensions, 2)),
        )
        return ToxicityModel(*empty_parameters, np.log1p(label_counts))
    buckets = _select_significant_subwords(examples, *sample_counts)
    return _train(
        _compute_subword_frequencies(examples, buckets),
        np.divide(label_counts, sample_counts) / sum(label_counts),
        buckets,
        dimensions,
        seed,
    )
