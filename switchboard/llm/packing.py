"""Pack tokenised documents into fixed-length sequences using Harmonic bin packing (Lee and Lee, JACM 1985)."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from switchboard.errors import ParameterError
from switchboard.llm.batches import CHUNK_BYTES, iter_chunk_slices
from switchboard.llm.records import assign_record_keys, unwrap_columns
from switchboard.llm.tokens import TOKEN, Encoder, supports_wordwise_encoding
from switchboard.llm.words import sanitize_text
from switchboard.operators.frames import get_shuffle_partitions

LANE_BYTES = 4 << 20
_BYTES_PER_DOCUMENT = 64
_ENCODE_BATCH_BYTES = 8 << 20
_MAX_COPIES_PER_LANE = 8
_LANES_PER_TASK = 8
_SEQUENCES_PER_LANE = 1 << 32
_PIECE_FIELDS = ("copy", "start", "length", "doc_tokens", "offset")


class Piece(NamedTuple):
    doc_id: object
    copy: int
    doc_tokens: int
    start: int
    length: int
    ids: bytes


def compute_piece_lengths(
    num_tokens: int, capacity: int, max_padding: float
) -> Iterator[int]:
    """Yield a document's piece lengths: full sequences, then the remainder as one piece if it fits its size class.

    A piece of class k occupies a slot of 1/k of a sequence. If it would waste more than ``max_padding`` of that slot,
    it is cut to fill a slot of the next class, and the excess becomes the new remainder.
    """
    num_full, remainder = divmod(num_tokens, capacity)
    yield from [capacity] * num_full
    while remainder:
        size_class = capacity // remainder
        fits_class = (
            remainder * size_class >= (1 - max_padding) * capacity
            or remainder == capacity // size_class
        )
        length = remainder if fits_class else capacity // (size_class + 1)
        yield length
        remainder -= length


def pack_harmonic_bins(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Pack pieces by size class. Class k covers lengths in (capacity / (k + 1), capacity / k], with k pieces per bin.

    Bins still open at the end, at most one per class, are merged using first-fit decreasing.
    """
    open_bins = defaultdict(list)
    for piece in pieces:
        size_class = capacity // piece.length
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class:
            yield open_bins.pop(size_class)

    def count_tokens(bin_pieces: list[Piece]) -> int:
        return sum(piece.length for piece in bin_pieces)

    merged_bins = []
    for open_bin in sorted(open_bins.values(), key=count_tokens, reverse=True):
        if target_bin := next(
            (
                candidate
                for candidate in merged_bins
                if count_tokens(candidate) + count_tokens(open_bin) <= capacity
            ),
            None,
        ):
            target_bin.extend(open_bin)
        else:
            merged_bins.append(open_bin)
    yield from merged_bins


def _split_documents(
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    end_id: int,
    capacity: int,
    max_padding: float,
) -> Iterator[tuple[int, Piece]]:
    """Tokenise and split each document, yielding (lane, piece) pairs in document order."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], _ENCODE_BATCH_BYTES):
            metadata = (
                batch[name][chunk].to_pylist() for name in ("lane", "doc_id", "copy")
            )
            for lane, doc_id, copy, ids in zip(
                *metadata, encoder.encode(batch["text"][chunk]), strict=True
            ):
                ids_with_eos = np.append(ids, TOKEN.type(end_id))
                start = 0
                for length in compute_piece_lengths(
                    len(ids_with_eos), capacity, max_padding
                ):
                    yield lane, Piece(
                        doc_id,
                        copy,
                        len(ids_with_eos),
                        start,
                        length,
                        ids_with_eos[start : start + length].tobytes(),
                    )
                    start += length


def _build_sequence(
    sequence_id: int, bin_pieces: list[Piece], capacity: int, pad_id: int
) -> dict:
    pieces, offset = [], 0
    for piece in bin_pieces:
        pieces.append({**piece._asdict(), "offset": offset})
        offset += piece.length
    ids = (
        b"".join(piece.ids for piece in bin_pieces)
        + np.full(capacity - offset, pad_id, TOKEN).tobytes()
    )
    return {
        "sequence_id": sequence_id,
        "n_tokens": offset,
        "ids": ids,
        "pieces": pieces,
    }


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    pad_id: int = 0,
    max_padding: float = 0.05,
    seed: int = 0,
    lane_bytes: int = LANE_BYTES,
) -> DataFrame:
    """Tokenise the documents, append ``end_id`` to each, and pack them into sequences of ``capacity`` tokens.

    Returns one row per sequence: ``sequence_id`` (unique, with gaps), ``n_tokens``, ``ids`` (little-endian unsigned
    32-bit, padded with ``pad_id``) and its ``pieces``: doc_id, copy, start (in the document), length, doc_tokens
    and offset (in the sequence). ``max_padding`` trades splits for padding; at 1 only oversized documents are split.

    One shuffle hashes the documents into buckets (lanes) of about ``lane_bytes`` of text. Harmonic only keeps one
    open bin per class, so lanes are packed independently in a streaming pass and token ids are never shuffled.
    The result is independent of input partitioning and task retries.

    A null or empty text encodes to just ``end_id``. Rows with the same doc_id and text are all packed, distinguished
    by ``copy``. doc_id may be null, other columns are ignored, and empty input produces no sequences.
    """
    if capacity < 1 or lane_bytes < 1 or not 0 <= max_padding <= 1:
        raise ParameterError(
            "capacity and lane_bytes must be positive, and max_padding between 0 and 1"
        )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Python workers reuse broadcast values across tasks, so the cache of encoded words is reused too.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, {} if supports_wordwise_encoding(tokenizer_json) else None)
    )

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    records = assign_record_keys(
        texts,
        octet_length("text") + _BYTES_PER_DOCUMENT,
        may_share_key=_MAX_COPIES_PER_LANE,
    )
    num_lanes = max(1, math.ceil(records.size / lane_bytes))
    num_tasks = max(
        min(num_lanes, get_shuffle_partitions(docs)),
        math.ceil(num_lanes / _LANES_PER_TASK),
    )
    copy_offset = (
        row_number().over(Window.partitionBy("task", "record").orderBy("lane")) - 1
    )
    partitioned_docs = (
        unwrap_columns(records.rows, "record")
        .withColumn("lane", pmod(xxhash64(lit(seed), "record"), lit(num_lanes)))
        .withColumn("task", (col("lane") % num_tasks).cast("int"))
        .repartitionById(num_tasks, "task")
        .withColumn("copy", col("record.copy") + copy_offset)
        .sortWithinPartitions(
            "lane", xxhash64("record", "copy", lit(seed)), "record", "copy"
        )
        .select("lane", "doc_id", "copy", "text")
    )
    piece_type = ", ".join(
        [
            f"doc_id: {dict(partitioned_docs.dtypes)['doc_id']}",
            *(f"{name}: bigint" for name in _PIECE_FIELDS),
        ]
    )
    schema = StructType.fromDDL(
        f"sequence_id bigint, n_tokens int, ids binary, pieces array<struct<{piece_type}>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _split_documents(
            batches, Encoder(*tokenizer_broadcast.value), end_id, capacity, max_padding
        )
        sequences = (
            _build_sequence(
                lane * _SEQUENCES_PER_LANE + bin_index, bin_pieces, capacity, pad_id
            )
            for lane, lane_pieces in groupby(pieces, itemgetter(0))
            for bin_index, bin_pieces in enumerate(
                pack_harmonic_bins(map(itemgetter(1), lane_pieces), capacity)
            )
        )
        for sequence_batch in batched(
            sequences, math.ceil(CHUNK_BYTES / (capacity * TOKEN.itemsize))
        ):
            yield pa.RecordBatch.from_pylist(list(sequence_batch), arrow_schema)

    return partitioned_docs.mapInArrow(pack_partition, schema)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed ``sequences`` into one row per piece, with its ``sequence_id`` and its slice of ``ids``."""
    piece_ids_expr = f"substring(ids, piece.offset * {TOKEN.itemsize} + 1, piece.length * {TOKEN.itemsize})"
    pieces_with_ids = expr(
        f"transform(pieces, piece -> named_struct('piece', piece, 'ids', {piece_ids_expr}))"
    )
    return sequences.select("sequence_id", inline(pieces_with_ids)).select(
        "piece.*", "sequence_id", "ids"
    )
