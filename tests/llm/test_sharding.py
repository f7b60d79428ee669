import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from switchboard.errors import ParameterError
from switchboard.llm.jobs import shard_manifest
from switchboard.llm.sharding import shuffle_into_shards, write_shards
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    uses_python_udf,
    with_conflicting_columns,
)


def test_writes_each_row_once_in_slot_order(spark, tmp_path):
    docs = with_conflicting_columns(
        documents(spark, [*edge_case_rows(), *((n, "short") for n in range(40))])
    )
    written_df = write_shards(
        docs.selectExpr("*", "'old' as Slot"),
        str(tmp_path / "shards"),
        5,
        bucket_bytes=20_000,
    )
    assert to_multiset(written_df.drop("shard", "slot").collect()) == to_multiset(
        docs.collect()
    )
    slots_by_shard = [
        [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert sorted(slots_by_shard) == [
        list(range(count)) for count in (10, 10, 11, 11, 11)
    ]


def test_shuffle_order_is_random_and_depends_only_on_rows_and_seed(spark):
    def get_shuffled_ids(num_partitions, seed):
        sharded_df = shuffle_into_shards(
            spark.range(4000, numPartitions=num_partitions), 4, seed
        )
        assert not uses_python_udf(sharded_df)
        return [
            row.id
            for row in sorted(
                sharded_df.collect(), key=lambda row: (row.shard, row.slot)
            )
        ]

    baseline = get_shuffled_ids(1, seed=0)
    assert baseline == get_shuffled_ids(7, seed=0)
    for other_order in (range(4000), np.roll(baseline, 1), get_shuffled_ids(1, seed=1)):
        assert abs(np.corrcoef(baseline, other_order)[0, 1]) < 0.06
    assert 0.47 < np.mean(np.diff(baseline) > 0) < 0.53


def test_distributes_duplicate_rows_evenly_across_shards(spark):
    skewed_df = spark.range(9000).selectExpr("if(id % 3 = 0, null, id) as doc_id")
    nulls_by_shard = Counter(
        row.shard
        for row in shuffle_into_shards(skewed_df, 6).collect()
        if row.doc_id is None
    )
    assert sum(nulls_by_shard.values()) == 3000
    assert all(400 < count < 600 for count in nulls_by_shard.values())


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, count):
    written_rows = write_shards(
        spark.range(count), str(tmp_path / "shards"), 8
    ).collect()
    assert (
        len({row.shard for row in written_rows if row.slot == 0})
        == len(written_rows)
        == count
    )


def test_rejects_zero_shards(spark):
    with pytest.raises(ParameterError):
        shuffle_into_shards(spark.range(1), 0)


def test_manifest_matches_source_documents(spark, data_root):
    source_rows = pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist()
    manifest = shard_manifest(spark, data_root / "sf0.001").collect()
    encoded = ((row["doc_id"], row["text"].encode()) for row in source_rows)
    assert to_multiset(row[:3] for row in manifest) == to_multiset(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded
    )
    assert Counter(row.shard for row in manifest) == dict.fromkeys(
        range(8), len(source_rows) // 8
    )
