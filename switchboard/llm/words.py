"""Column expressions for word tokenization and word n-grams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    transform,
    xxhash64,
    zip_with,
)

# A word is any sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column_name: str = "text") -> Column:
    """Replace nulls with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column_name), lit(""))


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for each array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _sliding_windows(
    words: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Build all n-grams of ``width`` words by doubling their length each pass. ``width`` must be a power of two."""

    def merge_adjacent(ngrams: Column, offset: int) -> Column:
        count = greatest(size(ngrams) - offset, lit(0))
        return zip_with(
            F.slice(ngrams, 1, count), F.slice(ngrams, offset + 1, count), combine
        )

    return (
        words
        if width == 1
        else let(
            _sliding_windows(words, width // 2, combine),
            lambda ngrams: merge_adjacent(ngrams, width // 2),
        )
    )


def window_hashes(words: Column, width: int) -> Column:
    return _sliding_windows(words, width, lambda left, right: xxhash64(left, right))


def window_texts(words: Column, width: int) -> Column:
    return _sliding_windows(
        words, width, lambda left, right: concat(left, lit(" "), right)
    )
