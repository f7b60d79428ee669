import random
import string
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from switchboard.llm import near_duplicates
from switchboard.llm.jobs import near_duplicate_groups
from switchboard.llm.jobs_sql import NEAR_DUPLICATE_GROUPS
from switchboard.llm.minhash import (
    NUM_HASHES,
    SIGNATURE_DTYPE,
    SimilarityConfig,
    permutation_multipliers,
    shingle_sets,
    signature,
    prune_candidate_pairs,
)
from switchboard.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from switchboard.operators.joins import BROADCAST_SETTING
from tests.llm.corpus import (
    to_multiset,
    documents,
    label_connected_components,
    edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)


def shingles(text, width):
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_duplicate_groups(rows, width):
    doc_shingles = [shingles(row[1], width) for row in rows]
    edges = (
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(doc_shingles), 2)
        if (overlap := len(a & b)) and 100 * overlap >= 80 * (len(a) + len(b) - overlap)
    )
    component_ids = label_connected_components([row[0] for row in rows], edges)
    return [
        (row[0], len(shingle_set), component_id, row[0] == component_id)
        for row, shingle_set, component_id in zip(
            rows, doc_shingles, component_ids, strict=True
        )
    ]


def adversarial_rows():
    """Build rows that stress near-duplicate detection.

    Covers a transitive chain, pairs at and just below the similarity threshold, near-identical
    copies, and duplicate pairs among many documents that share a passage.
    """
    chain_words = prose("chain", 200).split()
    boundary_words = prose("edge", 55).split()
    passage = prose("passage", 200)
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 8)]
    texts += [
        " ".join(f"{word}{n}" for word in boundary_words[:length])
        for n in (0, 1)
        for length in (44, 54 + n)
    ]
    texts += [f"{prose('copied', 60)} {n}" for n in range(60)]
    texts += [f"{passage} {prose(f'crowd{n}', 25)}" for n in range(80)]
    texts += [f"{passage} twin{n // 2} {prose(f'twins{n}', 24)}" for n in range(40)]
    texts += ["Two Words", "two\twords ", "two words more", "É", "é"]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *edge_case_rows(), (None, prose("repeated", 30))]


@pytest.mark.parametrize(
    ("block_weight", "max_broadcast_bytes"), [(4 << 20, "0"), (500_000, "10000000")]
)
def test_groups_match_brute_force_comparison(
    spark, setting, block_weight, max_broadcast_bytes
):
    setting(BROADCAST_SETTING, max_broadcast_bytes)
    groups_df = group_near_duplicates(
        with_conflicting_columns(documents(spark, adversarial_rows())),
        block_weight=block_weight,
    )
    assert to_multiset(groups_df.collect()) == to_multiset(
        brute_force_duplicate_groups(adversarial_rows(), 5)
    )


def test_shared_template_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    tile_row_counts = []
    original_per_tile = near_duplicates.per_tile

    def per_tile_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_per_tile(tiles, *args)

    monkeypatch.setattr(near_duplicates, "per_tile", per_tile_spy)
    rows = [(n, f"{prose('template', 100)} {prose(n, 18)}") for n in range(3000)]
    rows += [(3000 + n, f"{text} again") for n, text in rows[:3]]
    duplicates = (
        group_near_duplicates(documents(spark, rows), block_weight=1_600_000)
        .where("not kept")
        .collect()
    )
    assert sorted((row.doc_id, row.component_id) for row in duplicates) == [
        (3000, 0),
        (3001, 1),
        (3002, 2),
    ]
    assert max(tile_row_counts) < 20 * len(rows)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    duplicates = [(5, prose(0, 80)), (3, f"{prose(0, 80)} more"), (None, prose(0, 80))]
    docs = with_conflicting_columns(documents(spark, [*edge_case_rows(), *duplicates]))
    expected = to_multiset(row for row in docs.collect() if row.text != prose(0, 80))
    assert to_multiset(drop_near_duplicates(docs).collect()) == dict.fromkeys(
        expected, 1
    )


def test_job_matches_reference_sql(spark, data_root):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(data_root / "sf0.01/documents.parquet")
        ).create_view("documents")
        expected = connection.sql(NEAR_DUPLICATE_GROUPS).fetchall()
    assert to_multiset(
        near_duplicate_groups(spark, data_root / "sf0.01").collect()
    ) == to_multiset(expected)


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("shared", "surviving"), [(80, 1.0), (30, 0.0), (50, 0.0)])
def test_minhash_estimates_jaccard_and_pruning_keeps_similar_pairs(shared, surviving):
    num_exclusive = (100 - shared) // 2
    spans = range(shared + num_exclusive), range(num_exclusive, 100)
    texts = [
        " ".join(f"{n}-{word}" for word in span) for n in range(500) for span in spans
    ]
    signature_bytes = b"".join(
        signature(shingle_set, permutation_multipliers(0))
        for shingle_set in shingle_sets(pa.array(texts), 1)
    )
    signatures = np.frombuffer(signature_bytes, SIGNATURE_DTYPE).reshape(-1, NUM_HASHES)
    left_indices = np.arange(0, 1000, 2)
    estimates = (signatures[left_indices] == signatures[left_indices + 1]).mean(axis=1)
    assert estimates.mean() == pytest.approx(shared / 100, abs=0.005)
    assert estimates.var() == pytest.approx(
        shared * (100 - shared) / 100**2 / NUM_HASHES, rel=0.2
    )
    assert (
        len(
            prune_candidate_pairs(
                signatures,
                left_indices,
                left_indices + 1,
                SimilarityConfig().least_matches(),
            )[0]
        )
        == 500 * surviving
    )


def test_pruning_thresholds_match_posterior_probability_bound():
    config = SimilarityConfig(miss_probability=1e-3)
    grid = np.linspace(0, 1, 200_001)

    def posterior(num_matches, num_hashes):
        density = grid**num_matches * (1 - grid) ** (num_hashes - num_matches)
        return density[grid >= 0.8].sum() / density.sum()

    for round_number, min_matches in enumerate(config.least_matches(), 1):
        assert (
            posterior(min_matches - 1, 32 * round_number)
            < 1e-3 / 8
            <= posterior(min_matches, 32 * round_number)
        )
