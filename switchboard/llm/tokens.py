"""Encode full texts as token ids with a ``tokenizers`` vocabulary, using bounded memory."""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from switchboard.errors import ConfigError
from switchboard.llm.batches import sizes_to_offsets, concat_ranges, split_words

TOKEN = np.dtype("<u4")
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 32
# A tokenizer with this pipeline drops all whitespace and tokenizes each word independently.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Fast path: the pipeline only lowercases these words and splits off trailing punctuation, which is much faster here.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿА-я]*+)([!-&(-/:;?]*+)")
# ByteLevel maps bytes that are not printable in Latin-1 to code points starting at U+0100.
_BYTE_TO_UNICODE = {
    byte: 0x100 + index
    for index, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a public vocabulary in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ConfigError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(directory) / name)


def supports_wordwise_encoding(tokenizer_json: str) -> bool:
    """Return whether encoding word by word is guaranteed to give the same ids as encoding the full text."""
    config = json.loads(tokenizer_json)
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and all(
            token.split() == [token] and not _PLAIN_WORD.fullmatch(token)
            for token in added_tokens
        )
    )


class Encoder:
    """Per-task tokenizer with an optional ``cache`` of token ids to avoid re-encoding repeated words."""

    def __init__(self, tokenizer_json: str, cache: dict[str, bytes] | None):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._memory = cache
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. ``texts`` must not contain nulls."""
        if self._memory is None:
            for text in texts:
                yield np.array(
                    self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids,
                    TOKEN,
                )
            return
        words = split_words(texts)
        encoded = self._recall(words.distinct.to_numpy(zero_copy_only=False))
        sizes = np.fromiter(map(len, encoded), np.int64) // TOKEN.itemsize
        ids = np.frombuffer(b"".join(encoded), TOKEN)
        offsets = sizes_to_offsets(sizes)
        for word_indices in np.split(words.index, words.bounds[1:-1]):
            yield ids[concat_ranges(offsets[word_indices], sizes[word_indices])]

    def _recall(self, words: np.ndarray) -> list[bytes]:
        return [
            ids or self._encode_word(word)
            for word, ids in zip(words, map(self._memory.get, words), strict=True)
        ]

    def _encode_word(self, word: str) -> bytes:
        if plain_match := _PLAIN_WORD.fullmatch(word):
            return self._encode_run(plain_match[1].lower()) + self._encode_run(
                plain_match[2]
            )
        return self._remember(
            word, self._tokenizer.encode(word, add_special_tokens=False).ids
        )

    def _encode_run(self, segment: str) -> bytes:
        """Encode a segment of only lowercase letters or only punctuation directly with the tokenizer's model."""
        if (ids := self._memory.get(segment)) is not None:
            return ids
        byte_level_text = (
            segment
            if segment.isascii()
            else segment.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
        )
        return self._remember(
            segment, [token.id for token in self._model.tokenize(byte_level_text)]
        )

    def _remember(self, word: str, ids: list[int]) -> bytes:
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if (
            len(self._memory) < _MAX_CACHED_WORDS
            and len(word) <= _MAX_CACHED_WORD_LENGTH
        ):
            self._memory[word] = packed
        return packed
