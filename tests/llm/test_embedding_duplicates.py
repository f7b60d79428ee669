import math
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from switchboard.llm.embedding_duplicates import group_embeddings
from switchboard.llm.jobs import embedding_duplicate_groups
from switchboard.llm.jobs_sql import EMBEDDING_DUPLICATE_GROUPS
from switchboard.llm.quantization import IvfPqIndex
from switchboard.operators.joins import BROADCAST_SETTING
from tests.llm.corpus import to_multiset, label_connected_components

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def table(rows):
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=True)) for row in rows], SCHEMA
    )


def make_clustered_vectors(dimensions):
    """Generate clusters with cosine similarities above and below 0.98. The first holds a third of the vectors."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(60, dimensions))[
        np.maximum(np.arange(450) // 5 - 30, 0)
    ]
    vectors = centroids + rng.normal(0, 0.14, centroids.shape)
    return [(n, vector.tolist(), int(n % 7 == 0)) for n, vector in enumerate(vectors)]


def edge_case_vectors(vector):
    invalid_vectors = [
        None,
        [],
        [0.0] * len(vector),
        *(
            [invalid_value, *vector[1:]]
            for invalid_value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    return [
        *((1000 + n, embedding, 0) for n, embedding in enumerate(invalid_vectors * 2)),
        *[
            (2000, vector, None),
            (2001, vector, 0),
            (None, vector, 0),
            (2002, [*vector, 0.0], 0),
        ]
        * 2,
        (2003, [value * 1e30 for value in vector], 0),
        (2004, [*vector, 0.01], 0),
        (None, [1.0], 0),
    ]


def brute_force_duplicate_groups(rows):
    def normalize(row):
        values = np.array(row["embedding"] or [0], float)
        return (
            values / np.linalg.norm(values)
            if np.isfinite(values).all() and values.any()
            else None
        )

    valid_vectors = [
        (n, row["label"], normalize(row))
        for n, row in enumerate(rows)
        if normalize(row) is not None
    ]
    edges = [
        (src, dst)
        for (src, src_label, a), (dst, dst_label, b) in combinations(valid_vectors, 2)
        if src_label is not None
        and (src_label, len(a)) == (dst_label, len(b))
        and a @ b >= 0.98
    ]
    degrees = Counter(index for edge in edges for index in edge)
    vec_ids = [row["vec_id"] for row in rows]
    return [
        (vec_ids[n], degrees[n], component_id, vec_ids[n] == component_id)
        for n, component_id in enumerate(label_connected_components(vec_ids, edges))
    ]


@pytest.mark.parametrize(
    ("dimensions", "tuning", "max_broadcast_bytes"),
    [
        (64, {"lists": 30}, "10000000"),
        (11, {"lists": 12, "block_rows": 25, "sample_size": 40}, "0"),
    ],
)
def test_duplicate_groups_match_brute_force(
    spark, setting, dimensions, tuning, max_broadcast_bytes
):
    setting(BROADCAST_SETTING, max_broadcast_bytes)
    rows = make_clustered_vectors(dimensions)
    input_table = table([*rows, *edge_case_vectors(rows[200][1])])
    embeddings_df = spark.createDataFrame(input_table).withColumns(
        dict.fromkeys(["key", "vector", "Kept", "node"], lit(1))
    )
    assert to_multiset(
        group_embeddings(embeddings_df, 0.98, **tuning).collect()
    ) == to_multiset(brute_force_duplicate_groups(input_table.to_pylist()))


def test_job_matches_reference_sql(spark, data_root, tmp_path):
    source_rows = pq.read_table(data_root / "sf0.01/embeddings.parquet").to_pylist()
    synthetic_rows = [(-1 - n, *rest) for n, *rest in make_clustered_vectors(64)[130:]]
    pq.write_table(
        table([*(row.values() for row in source_rows), *synthetic_rows]),
        tmp_path / "embeddings.parquet",
    )
    with duckdb.connect() as connection:
        connection.read_parquet(str(tmp_path / "embeddings.parquet")).create_view(
            "embeddings"
        )
        expected = connection.sql(EMBEDDING_DUPLICATE_GROUPS).fetchall()
    assert to_multiset(
        embedding_duplicate_groups(spark, tmp_path).collect()
    ) == to_multiset(expected)


def test_ivf_pq_index_prunes_nearly_all_unrelated_pairs():
    vectors = np.random.default_rng(0).normal(size=(4000, 64)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = IvfPqIndex.fit(vectors[:2000], 200)
    assignments, probes = index.probes(vectors, 0.2)
    assert np.mean([len(probed_lists) for probed_lists in probes]) < 20
    largest_list = np.bincount(assignments).argmax()
    members = vectors[assignments == largest_list]
    encoded = index.encode(members, assignments[assignments == largest_list])
    assert index.may_be_within(0.2, largest_list, *encoded, members).diagonal().all()
    assert index.may_be_within(0.2, largest_list, *encoded, vectors).mean() < 0.005


@pytest.mark.parametrize(
    ("reach", "least_recall", "most_probes"), [(1.0, 1.0, 12), (0.4, 0.99, 4)]
)
def test_probe_recall_at_similarity_threshold(reach, least_recall, most_probes):
    bases = np.linalg.qr(np.random.default_rng(1).normal(size=(3000, 64, 2))).Q.astype(
        np.float32
    )
    left_vectors = bases[..., 0]
    right_vectors = bases @ np.float32([0.98, math.sqrt(1 - 0.98**2)])
    assignments, probes = IvfPqIndex.fit(bases[..., 1], 100).probes(
        np.vstack([left_vectors, right_vectors]), reach * 0.2
    )
    assert (
        np.mean(
            [
                assignments[n] in probes[n + 3000] or assignments[n + 3000] in probes[n]
                for n in range(3000)
            ]
        )
        >= least_recall
    )
    assert np.mean([len(probed_lists) for probed_lists in probes]) < most_probes


@pytest.mark.parametrize("rows", [[], [(1, None, 0)], [(1, [1.0, 2.0], 0)]])
def test_handles_empty_and_single_row_inputs(spark, rows):
    assert group_embeddings(spark.createDataFrame(table(rows)), 0.98).collect() == [
        (1, 0, 1, True)
    ] * len(rows)
