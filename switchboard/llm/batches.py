"""Task-local helpers that split Arrow text batches into size-bounded chunks and index their words with NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20


class WordBatch(NamedTuple):
    """Dictionary-encoded words of a text batch. Most words repeat, so per-word work runs only on ``distinct``."""

    distinct: pa.Array
    index: np.ndarray
    """Index into ``distinct`` for each word occurrence."""
    bounds: np.ndarray
    """Offsets into ``index``: the words of text ``n`` span ``bounds[n]:bounds[n + 1]``."""


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def iter_chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield size-bounded slices of non-null texts to limit downstream memory use."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + 1, limit)


def split_words(texts: pa.Array) -> WordBatch:
    """Split non-null texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    offsets = sizes_to_offsets(pc.list_value_length(word_lists).to_numpy())
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_positions = np.flatnonzero(
        indices == pc.index(encoded.dictionary, "").as_py()
    )
    return WordBatch(
        encoded.dictionary,
        np.delete(indices, empty_positions),
        offsets - np.searchsorted(empty_positions, offsets),
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and their offsets."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts), pa.scalar("", texts.type)
    )[0]
    return np.frombuffer(joined.as_buffer(), np.uint8), offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty segments sum to 0."""
    totals = np.zeros(len(offsets) - 1)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=np.float64)
    return totals


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser so that every input bit affects all 64 output bits."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))
