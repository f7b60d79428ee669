import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from switchboard.llm.jobs import toxicity_scores
from switchboard.llm.toxicity import fit_toxicity_model
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)

# These insults are made up for the test.
INSULTS = ["grumblewort", "snorfpickle", "dratchwhig"]


def insulting(seed, words, insults=INSULTS):
    return " ".join(
        [prose(seed, words), *random.Random(seed).choices(insults, k=2 + words // 40)]
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def test_detects_unseen_misspellings_and_scores_edge_case_rows(spark):
    training_rows = [
        (n, (prose if n % 5 else insulting)(n, 20 + n % 60)) for n in range(300)
    ]
    label_rows = [
        *((n, int(n % 5 == 0)) for n in range(300)),
        (0, 0),
        (1, None),
        (None, 1),
        (900, 0),
        (906, 0),
        (5000, 1),
    ]
    model = fit_toxicity_model(
        with_conflicting_columns(documents(spark, training_rows + edge_case_rows())),
        labels(spark, label_rows),
        200,
    )
    misspellings = ["grumbleworrt", "Sn0rfpickle!", "DRATCHWIG", "grumblewörts"]
    long_toxic_text = f"{prose(9, 20_000)} {insulting(9, 400)}"
    toxic_rows = [
        *((n, insulting(f"new{n}", 30, [word])) for n, word in enumerate(misspellings)),
        (9, long_toxic_text),
    ]
    clean_rows = [(n, prose(f"new{n}", n - 9)) for n in range(10, 50)]
    docs = with_conflicting_columns(
        documents(spark, [*toxic_rows, *clean_rows, *edge_case_rows()])
    )
    rows = model.score(docs.selectExpr("*", "'old' as SCORE")).collect()
    assert to_multiset(row[:-1] for row in rows) == to_multiset(docs.collect())
    assert all(0 <= row.score <= 1 for row in rows)
    assert {row.doc_id for row in rows if row.score >= 0.3} == {0, 1, 2, 3, 9}
    assert len({row.score for row in rows if row.doc_id in (900, 901, 902)}) == 1


def test_learns_rare_insults_alongside_many_common_ones(spark):
    # These insults are random letters, made up for the test.
    rng = random.Random(0)
    words = ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(310)]
    common, rare = words[:300], words[300:]
    insult_lists = [
        *(rng.sample(common, 30) for _ in range(600)),
        *([word] * 3 for word in rare * 20),
    ]
    texts = [
        " ".join([prose(n, 20), *insults])
        for n, insults in enumerate([*insult_lists, *[[]] * len(insult_lists)])
    ]
    label_rows = [(n, int(n < len(insult_lists))) for n in range(len(texts))]
    model = fit_toxicity_model(
        documents(spark, list(enumerate(texts))), labels(spark, label_rows)
    )
    unseen_texts = [
        *(insulting(word, 20, [word]) for word in rare),
        *(prose(f"new{n}", 20) for n in range(10)),
    ]
    rows = model.score(documents(spark, list(enumerate(unseen_texts)))).collect()
    assert {row.doc_id for row in rows if row.score >= 0.3} == set(range(len(rare)))
    assert len(model.buckets) > 7000


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25), ([(1, 1), (2, 0)], 0.5)]
)
def test_score_falls_back_to_class_prior_with_insufficient_training_data(
    spark, marks, score
):
    docs = documents(spark, [(1, "one"), (2, "two")])
    model = fit_toxicity_model(docs, labels(spark, marks))
    assert [row.score for row in model.score(docs).collect()] == pytest.approx(
        [score] * 2, abs=0.01
    )
    assert model.score(documents(spark, [])).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, data_root, tmp_path):
    labels_table = pq.read_table(data_root / "sf0.1/labels.parquet")
    true_labels = dict(
        zip(
            labels_table["doc_id"].to_pylist(),
            labels_table["toxic"].to_pylist(),
            strict=True,
        )
    )
    flipped_labels = [
        label ^ (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, label in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(data_root / "sf0.1/documents.parquet")
    rows = toxicity_scores(spark, tmp_path).collect()
    actual, predicted = np.array(
        [
            (true_labels[r.doc_id], r.predicted)
            for r in rows
            if r.held_out and r.doc_id in true_labels
        ]
    ).T
    assert predicted[actual == 1].mean() >= 0.93
    assert predicted[actual == 0].mean() <= 0.01
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
