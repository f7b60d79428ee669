"""Tests for the skew-handling operators, covering both their small-input and large-input code paths."""

import random
from datetime import date
from itertools import accumulate, product

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from switchboard.operators.components import connected_components
from switchboard.operators.joins import (
    BROADCAST_SETTING,
    LookupTable,
    apply_bloom_filter,
    salted_join,
)
from switchboard.operators.ranking import (
    get_top_row_per_key,
    assign_chunks,
    add_row_numbers,
    build_sort_key,
    add_running_totals,
)
from switchboard.sinks import named_files
from switchboard.streaming.runner import deduplicate_within_partitions
from tests.brute_force.basics import group_by_key, nulls_last
from tests.samples import hours_after_start


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark, setting):
    """Return a DataFrame with one hot key, some null keys, and IDs that share a common prefix."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark.range(3000).selectExpr(
        "case when id % 10 < 8 then 'hot' when id % 10 = 8 then concat('cold', id % 7) end as owner",
        "concat('same-start-', xxhash64(id)) as name",
    )


@pytest.mark.parametrize(
    ("data_type", "choices"),
    [
        ("string", ["", "a", "ab", "a\0", "b", "～", "😀"]),
        ("bigint", [-(2**63), -1, 0, 2**63 - 1]),
        ("boolean", [False, True]),
        (
            "timestamp",
            [hours_after_start(-600_000), hours_after_start(0), hours_after_start(1)],
        ),
        ("date", [date(1960, 1, 1), date(2026, 3, 2)]),
    ],
)
@pytest.mark.parametrize("descending", [False, True])
def test_sort_key_treats_null_as_greatest_value(spark, data_type, choices, descending):
    choices = [None, *choices]
    df = spark.createDataFrame(enumerate(choices), f"place int, value {data_type}")
    sorted_rows = df.orderBy(
        build_sort_key([(col("value"), data_type, descending)])
    ).collect()
    assert [choices[row.place] for row in sorted_rows] == sorted(
        choices, key=nulls_last, reverse=descending
    )


def test_top_row_per_key_preserves_whole_rows_and_is_idempotent(spark):
    df = spark.createDataFrame(
        [(None, 1, "x"), (None, 2, None), ("", 1, "y")],
        "key string, rank int, note string",
    )
    top_df = get_top_row_per_key(df, ["key"], [("rank", True)])
    assert (
        set(top_df.collect())
        == set(get_top_row_per_key(top_df, ["key"], [("rank", True)]).collect())
        == {(None, 2, None), ("", 1, "y")}
    )


@pytest.mark.parametrize("max_group_rows", [100, 10_000])
def test_row_numbers_match_on_small_and_large_group_paths(skewed, max_group_rows):
    expected = {
        (owner, name, position)
        for owner, names in group_by_key(skewed.collect()).items()
        for position, name in enumerate(sorted(names), 1)
    }
    numbered_df = add_row_numbers(skewed, ["owner"], ["name"], max_group_rows)
    assert ("row_number" in get_executed_plan(numbered_df)) == (
        max_group_rows == 10_000
    )
    assert sorted(map(tuple, numbered_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_chunks_are_full_consecutive_and_complete(skewed):
    chunked_rows = (
        assign_chunks(skewed, ["owner"], ["name"], 600)
        .where("owner = 'hot'")
        .orderBy("name")
        .collect()
    )
    assert [(row.chunk, row.is_last) for row in chunked_rows] == [
        (index // 600 + 1, index >= 1800) for index in range(2400)
    ]


@pytest.mark.parametrize("max_bytes", [0, 1000])
def test_lookup_table_is_broadcast_only_within_size_threshold(
    spark, setting, max_bytes
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting(BROADCAST_SETTING, str(max_bytes))
    unmatched_df = LookupTable.of(spark.range(3, 10)).join_to(
        spark.range(10), ["id"], "left_anti"
    )
    assert ("Broadcast" in get_executed_plan(unmatched_df)) == bool(max_bytes)
    assert sorted(row.id for row in unmatched_df.collect()) == [0, 1, 2]


def test_bloom_filter_keeps_all_matches_without_shuffling_input(spark):
    df = spark.range(200_000).selectExpr(
        "cast(id as string) as key", "repeat('x', id % 9) as body"
    )
    filtered_df = apply_bloom_filter(df, df.select("key").where("key like '%7'"))
    assert filtered_df.where("key like '%7'").count() == 20_000
    assert filtered_df.count() < 20_010
    assert get_executed_plan(filtered_df).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("group", [[], ["owner"]])
def test_running_totals_accumulate_across_partitions(skewed, group):
    names_by_group = group_by_key(
        (row.owner if group else "", row.name) for row in skewed.collect()
    )
    expected = {
        pair
        for names in map(sorted, names_by_group.values())
        for pair in zip(names, accumulate(map(len, names)), strict=True)
    }
    totals_df = add_running_totals(skewed, group, ["name"], letters=F.length("name"))
    assert {(row.name, row.letters) for row in totals_df.collect()} == expected
    assert (
        max(
            row["count"]
            for row in totals_df.groupBy(spark_partition_id()).count().collect()
        )
        < 1200
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(skewed, setting, how):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    counts_df = skewed.groupBy("owner").count().where("owner != 'cold1'")
    joined_df = salted_join(skewed, counts_df, ["owner"], how, rows_per_salt=100)
    assert sorted(joined_df.collect(), key=repr) == sorted(
        skewed.join(counts_df, "owner", how).collect(), key=repr
    )
    partition_counts = (
        joined_df.where("owner = 'hot'").groupBy(spark_partition_id()).count().collect()
    )
    assert max(row["count"] for row in partition_counts) < 2400 / 2


@pytest.mark.parametrize(
    ("length", "max_broadcast_bytes"), [(300, "1000000"), (12, "0")]
)
def test_connected_components_handles_long_chains_and_star_graphs(
    spark, setting, length, max_broadcast_bytes
):
    setting(BROADCAST_SETTING, max_broadcast_bytes)
    chain = [f"chain{n}" for n in range(length)]
    random.Random(1).shuffle(chain)
    spokes = [f"spoke{n}" for n in range(500)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *product(["hub"], spokes),
        ("a", "b"),
        ("b", "a"),
        ("alone", "alone"),
    ]
    labels_df = connected_components(
        spark.createDataFrame(edges, "left string, right string")
    ).rows
    components = group_by_key((row.component, row.node) for row in labels_df.collect())
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, ["hub", *spokes], ["a", "b"], ["alone"]])
    )


def test_component_labels_are_independent_of_edge_order(spark):
    edges = [(f"n{number}", f"n{number + 1}") for number in range(100)]
    edge_dfs = (
        spark.createDataFrame(edge_list, "left string, right string")
        for edge_list in (edges, edges[::-1])
    )
    assert (
        len(
            {
                row.component
                for df in edge_dfs
                for row in connected_components(df).rows.collect()
            }
        )
        == 1
    )


def test_deduplication_keeps_one_row_per_key_per_partition(spark):
    df = spark.range(1000, numPartitions=2).selectExpr(
        "id as time", "if(id = 7, null, 'hot') as key"
    )
    assert sorted(deduplicate_within_partitions(df, "time").collect()) == [
        (0, "hot"),
        (7, None),
        (500, "hot"),
    ]


def test_task_retries_leave_no_duplicate_or_partial_files(spark, tmp_path, monkeypatch):
    original_write_each = named_files._write_each

    def fail_on_first_attempt(root_uri, batches):
        written = original_write_each(root_uri, batches)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is lost")
        return written

    monkeypatch.setattr(named_files, "_write_each", fail_on_first_attempt)
    parts_df = spark.range(200).selectExpr(
        "id % 20 as name", "id as part", "repeat(id % 20, 100) as text"
    )
    named_files.write_files(parts_df, tmp_path / "a b", expr("concat('deep/', name)"))
    file_contents = {
        path.name: path.read_text() for path in (tmp_path / "a b/deep").iterdir()
    }
    assert file_contents == {str(number): str(number) * 1000 for number in range(20)}
