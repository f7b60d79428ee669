from collections import Counter

import pytest

from switchboard.errors import ParameterError
from switchboard.llm.jobs import plan_production_mix
from switchboard.llm.mixing import mix_sources
from switchboard.operators.joins import BROADCAST_SETTING
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    prose,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)

DOC_COUNTS_BY_SOURCE = {"hot": 300, "B": 10, "a": 120, "é": 40, None: 60, "z": 90}
SOURCES = [
    source for source, count in DOC_COUNTS_BY_SOURCE.items() for _ in range(count)
]
ROWS = [(n, prose(n, 5 + n % 20), "en", source) for n, source in enumerate(SOURCES)]


def redistribute_targets(sizes, weights, budget, max_epochs):
    targets = {}
    while remaining := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = [
            source
            for source in remaining
            if scale * weights[source] > max_epochs * sizes[source]
        ]
        targets |= {
            source: min(scale * weights[source], max_epochs * sizes[source])
            for source in capped or remaining
        }
    return targets


def test_interleaves_sources_proportionally_within_budget(spark):
    sizes = Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len(split_words(text))
    weights = dict(zip(["B", "a", "hot", "z", "é", None], [5, 2, 1] * 2, strict=True))
    budget = 1.5 * sizes.total()
    targets = redistribute_targets(sizes, weights, budget, 2)
    mix = plan_production_mix(documents(spark, ROWS))
    mixed_rows = mix.documents(numbered=True).collect()
    usage = mix.usage().collect()
    assert not uses_python_udf(mix.documents())
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert {row.source: row.source_size for row in usage} == sizes

    emitted_words, finish_times = Counter(), []
    for row in mixed_rows:
        emitted_words[row.source] += len(split_words(row.text))
        finish_times.append(round(emitted_words[row.source] / targets[row.source], 12))
        assert row.epoch == (emitted_words[row.source] > sizes[row.source])
    assert finish_times == sorted(finish_times)
    assert [row.position for row in mixed_rows] == list(range(len(mixed_rows)))
    assert budget - 24 < emitted_words.total() <= budget
    assert all(
        abs(emitted_words[source] - target) <= 24 for source, target in targets.items()
    )
    occurrences = Counter(row.doc_id for row in mixed_rows)
    assert [row.taken for row in usage] == [
        row.size * occurrences[row.doc_id] for row in usage
    ]
    assert len(usage) == len(ROWS)
    ids_by_epoch = [
        [row.doc_id for row in mixed_rows if (row.source, row.epoch) == ("z", epoch)]
        for epoch in (0, 1)
    ]
    assert (
        sorted(ids_by_epoch[0])
        == sorted(ids_by_epoch[1])
        != ids_by_epoch[0]
        != ids_by_epoch[1]
    )


def test_edge_case_mix_is_independent_of_partitioning_and_join_strategy(spark, setting):
    def run_mix(num_partitions):
        docs = with_conflicting_columns(
            documents(
                spark,
                [*edge_case_rows(), (1, "left out", "en", "other")],
                num_partitions,
            )
        )
        mix = mix_sources(docs, {"site": 1, None: 1}, budget_share=5, max_epochs=2)
        return docs.collect(), mix.documents().collect(), mix.usage().collect()

    input_rows, mixed_rows, usage = run_mix(1)
    assert to_multiset(mixed_rows) == to_multiset(
        2
        * [row for row in input_rows if split_words(row.text) and row.source != "other"]
    )
    assert to_multiset((row.doc_id, row.taken) for row in usage) == to_multiset(
        (row.doc_id, 2 * len(split_words(row.text)) * (row.source != "other"))
        for row in input_rows
    )
    setting(BROADCAST_SETTING, "0")
    assert run_mix(5)[1] == mixed_rows


def test_empty_input_returns_empty_mix(spark):
    mix = plan_production_mix(documents(spark, []))
    assert mix.documents().collect() == mix.usage().collect() == []


@pytest.mark.parametrize("weights", [[], [1, -1], {"a": float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ParameterError):
        mix_sources(documents(spark, []), weights)
