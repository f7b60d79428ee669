"""Small test corpora. All text is synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import expr, lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally or that require quoting.
CONFLICTING_COLUMNS = (
    "row",
    "record",
    "Bucket",
    "size",
    "host",
    "words",
    "text_key",
    "count",
    "copy",
    "_salt",
    "a.b",
    "c`d",
)


def prose(seed, words, syllables="ba ko mi ru te sa lo ne vi da".split()):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows, num_partitions=3):
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    full_rows = [
        (*row, *("en", "site")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=True)) for row in full_rows], SCHEMA
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(docs_df):
    return docs_df.select(
        "*",
        *(lit(name).alias(name) for name in CONFLICTING_COLUMNS),
        expr("map('k', doc_id) as tags"),
    )


def edge_case_rows():
    """Return rows covering nulls in every column, blank and very long text, and partial and exact duplicates."""
    return [
        (900, None, None, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r"),
        (903, "no break here 😀 İß é \0"),
        (904, prose("long", 30_000)),
        (905, "a" * 20_000),
        (906, prose("same id", 30)),
        (906, prose("other text", 30), "en", None),
        *[(907, prose("repeated", 30))] * 3,
        (None, prose("no id", 30)),
        (None, None, None, None),
    ]


def to_multiset(rows):
    return Counter(map(repr, map(tuple, rows)))


def label_connected_components(node_ids, edges):
    """Return the minimum non-null ID in each node's component. ``edges`` are pairs of indices into ``node_ids``."""
    components = [{index} for index in range(len(node_ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for index in merged:
                components[index] = merged
    return [
        min(
            (node_ids[index] for index in component if node_ids[index] is not None),
            default=None,
        )
        for component in components
    ]


def uses_python_udf(df):
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
