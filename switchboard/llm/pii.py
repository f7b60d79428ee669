"""Replace PII and secrets with keyed surrogates that are consistent across a corpus."""

from __future__ import annotations

import hmac
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    min_by,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from switchboard.errors import ParameterError
from switchboard.llm.entities import Mention, find_mentions
from switchboard.llm.records import fingerprint, own, unwrap_columns, wrap_columns
from switchboard.llm.surrogates import draw, match_original_format
from switchboard.llm.words import sanitize_text
from switchboard.operators.frames import union_all
from switchboard.operators.joins import LookupTable, apply_bloom_filter
from switchboard.session import stage, stage_with_metrics

_ENTITY_KEY_COLUMNS = ["digest", "shape"]
_MIN_KEY_BYTES = 16
_ATTEMPTS_PER_RETRY = 15


def _digest(key: bytes, kind: str, value: str) -> bytes:
    return hmac.digest(key, f"{kind} {value}".encode(), "sha256")[:16]


def _extract_entities(texts: DataFrame, key: bytes) -> DataFrame:
    """Return text_key, kind, digest and shape for the distinct entities in each text."""
    data_type = DataType.fromDDL(
        "array<struct<kind:string, digest:binary, shape:string>>"
    )
    arrow_type = to_arrow_type(data_type)

    @arrow_udf(data_type)
    def detect_entities(batch: pa.Array) -> pa.Array:
        entities_by_row = [None] * len(batch)
        for row_index, _, mentions in find_mentions(batch):
            entities_by_row[row_index] = list(
                {
                    (
                        mention.kind,
                        _digest(key, mention.kind, mention.value),
                        mention.shape,
                    )
                    for mention in mentions
                }
            )
        return pa.array(entities_by_row, arrow_type)

    return texts.select("text_key", inline(detect_entities("text")))


def _propose_surrogates(pending: DataFrame, attempts: range, key: bytes) -> DataFrame:
    """Return one candidate per surrogate digest, preferring the earliest attempt and then the lowest entity key."""

    @arrow_udf("binary")
    def compute_surrogate_digests(
        kinds: pa.Array, digests: pa.Array, shapes: pa.Array, attempt_numbers: pa.Array
    ) -> pa.Array:
        entities = zip(
            *(
                column.to_pylist()
                for column in (kinds, digests, shapes, attempt_numbers)
            ),
            strict=True,
        )
        return pa.array(
            [_digest(key, entity[0], draw(*entity)) for entity in entities], pa.binary()
        )

    return (
        pending.withColumn(
            "attempt", explode(sequence(lit(attempts[0]), lit(attempts[-1])))
        )
        .withColumn(
            "surrogate",
            compute_surrogate_digests("kind", *_ENTITY_KEY_COLUMNS, "attempt"),
        )
        .groupBy("surrogate")
        .agg(F.min(struct("attempt", *_ENTITY_KEY_COLUMNS)).alias("claim"))
        .select("surrogate", "claim.*")
    )


def _resolve_surrogate_collisions(entities: DataFrame, key: bytes) -> DataFrame:
    """Find an attempt for each entity whose surrogate collides with no real entity and no other surrogate.

    Almost all resolve on the first attempt. The rest are retried, which terminates as formats widen with the attempts.
    """
    reserved = entities.selectExpr("digest as surrogate")
    resolved = []
    pending = entities
    attempts = range(1)
    remaining = True
    while remaining:
        candidates = stage(_propose_surrogates(pending, attempts, key))
        available = candidates.join(
            apply_bloom_filter(reserved, candidates.select("surrogate")),
            "surrogate",
            "left_anti",
        )
        first_attempt_aggs = F.min("attempt").alias("attempt"), min_by(
            "surrogate", "attempt"
        ).alias("surrogate")
        resolved.append(
            stage(available.groupBy(*_ENTITY_KEY_COLUMNS).agg(*first_attempt_aggs))
        )
        reserved = reserved.union(resolved[-1].select("surrogate"))
        pending, remaining = stage_with_metrics(
            pending.join(resolved[-1], _ENTITY_KEY_COLUMNS, "left_anti"), count("*")
        )
        attempts = range(attempts.stop, attempts.stop + _ATTEMPTS_PER_RETRY)
    return union_all(resolved).drop("surrogate")


def _replace_mentions(
    text: str, mentions: list[Mention], retries: list[dict], key: bytes
) -> dict:
    attempt_by_entity = {
        (retry["digest"], retry["shape"]): retry["attempt"] for retry in retries
    }
    parts = []
    spans = []
    input_offset = 0
    output_length = 0
    for start, end, kind, value, shape in mentions:
        digest = _digest(key, kind, value)
        raw_surrogate = draw(
            kind, digest, shape, attempt_by_entity.get((digest, shape), 0)
        )
        surrogate = match_original_format(text[start:end], kind, value, raw_surrogate)
        parts += [text[input_offset:start], surrogate]
        spans.append(
            {
                "kind": kind,
                "start": output_length + start - input_offset,
                "length": len(surrogate),
            }
        )
        input_offset, output_length = end, output_length + start - input_offset + len(
            surrogate
        )
    return {"text": "".join([*parts, text[input_offset:]]), "surrogates": spans}


def replace_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace the entities in each ``text``, and list the inserted ``surrogates``: kind, start (0-based) and length.

    Detects email addresses, phone, card, IBAN and US social security numbers, IP addresses, credentials, and names
    that follow a title or have a common given name. Surrogates preserve the original's format, script and gender.

    An entity maps to one surrogate across the corpus regardless of formatting, and a standalone surname is replaced
    consistently with the full name in the same text. Surrogates never collide with each other or with real entities
    in the corpus. They derive from the secret ``key``; collision checks store and shuffle only HMACs and formats.

    Texts without entities, including null and empty ones, are unchanged and list no surrogates. Identical texts give
    identical output, and long texts are not truncated. Other columns pass through, but ``surrogates`` is overwritten.
    """
    if len(key) < _MIN_KEY_BYTES:
        raise ParameterError(f"the key must have at least {_MIN_KEY_BYTES} bytes")
    texts = wrap_columns(docs, text=sanitize_text(), text_key=fingerprint(col("text")))
    mentions = stage(_extract_entities(texts, key))
    retried_entities = LookupTable.of(
        _resolve_surrogate_collisions(
            stage(mentions.drop("text_key").distinct()), key
        ).where("attempt > 0")
    )
    grouped_by_text = retried_entities.join_to(mentions, _ENTITY_KEY_COLUMNS).groupBy(
        "text_key"
    )
    retries_by_text = LookupTable.of(
        grouped_by_text.agg(
            collect_set(struct(*_ENTITY_KEY_COLUMNS, "attempt")).alias("retries")
        )
    )

    data_type = DataType.fromDDL(
        "text string, surrogates array<struct<kind:string, start:int, length:int>>"
    )
    arrow_type = to_arrow_type(data_type)

    @arrow_udf(data_type)
    def rewrite_texts(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch, batch_retries in batches:
            replacements = [None] * len(batch)
            for row_index, text, row_mentions in find_mentions(batch):
                replacements[row_index] = _replace_mentions(
                    text, row_mentions, batch_retries[row_index].as_py() or [], key
                )
            yield pa.array(replacements, arrow_type)

    rewritten_docs = retries_by_text.join_to(texts, ["text_key"], "left").withColumn(
        "change", rewrite_texts("text", "retries")
    )
    result_columns = {
        "text": coalesce("change.text", own("text")),
        "surrogates": coalesce("change.surrogates", array()),
    }
    return unwrap_columns(rewritten_docs.withColumns(result_columns), *result_columns)
