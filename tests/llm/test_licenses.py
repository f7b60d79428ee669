import random
import textwrap
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from switchboard.errors import ParameterError
from switchboard.llm.jobs import license_findings
from switchboard.llm.license_texts import TEMPLATES
from switchboard.llm.licenses import scan_licenses
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    prose,
    uses_python_udf,
    with_conflicting_columns,
)

LICENSE_TEXTS = dict(reversed(TEMPLATES))


def as_comment(text):
    return "\n".join(f" * {line}" for line in textwrap.wrap(text, 60))


def test_detects_licenses_regardless_of_formatting(spark):
    # The copyright holder is fictional.
    custom_bsd = LICENSE_TEXTS["BSD-3-Clause"].replace(
        "the copyright holder", "Invented Widgets Ltd"
    )
    cases = {
        f"Copyright 2020\n{as_comment(custom_bsd)}\n{prose(1, 400)}": ["BSD-3-Clause"],
        as_comment(LICENSE_TEXTS["BSD-2-Clause"]): ["BSD-2-Clause"],
        f"{LICENSE_TEXTS['MIT']}\n{prose(2, 9)}\n{LICENSE_TEXTS['Apache-2.0'].upper()}": [
            "Apache-2.0",
            "MIT",
        ],
        f"{prose(3, 50)}. Released under the MIT licence. {prose(4, 50)}": ["MIT"],
        "This work is licensed under the GNU General Public License,\nversion 2.": [
            "GPL-2.0"
        ],
        "// Licensed under the GPLv3": ["GPL-3.0"],
        "# SPDX-License-Identifier: LGPL-2.1\nimport os": ["LGPL-2.1"],
        f"Licensed under CC BY-NC 4.0.\n{prose(5, 9)}\nAll rights reserved.": [
            "All-Rights-Reserved",
            "CC-BY-NC-4.0",
        ],
        f"{prose(6, 30_000)}\nLicensed under CC BY 4.0": ["CC-BY-4.0"],
        "Taxis are licensed under the rules of the city, and all seats are reserved.": [],
    }
    scanned_df = scan_licenses(documents(spark, list(enumerate(cases))))
    assert not uses_python_udf(scanned_df)
    rows = sorted(scanned_df.collect())
    assert [
        sorted(finding.license for finding in row.findings) for row in rows
    ] == list(cases.values())
    (mit_finding,) = rows[3].findings
    assert (
        rows[3].text[mit_finding.start :][: mit_finding.length]
        == "Released under the MIT licence."
    )


def find_license_passages(spark, texts):
    rows = sorted(scan_licenses(documents(spark, list(enumerate(texts)))).collect())
    return [
        {
            finding.license: row.text[finding.start :][: finding.length]
            for finding in row.findings
        }
        for row in rows
    ]


def flattened(text):
    return " ".join(text.split()).rstrip("./").removesuffix(".0")


def test_detects_every_template_within_a_long_line(spark):
    texts = [
        f"{prose(n, 150)} {flattened(text)} {prose(-n, 150)}"
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    assert find_license_passages(spark, map(flattened, texts)) == [
        {name: flattened(text)} for name, text in TEMPLATES
    ]


def test_locates_notices_within_longer_sentences(spark):
    bsd2 = flattened(LICENSE_TEXTS["BSD-2-Clause"])
    bsd3 = flattened(LICENSE_TEXTS["BSD-3-Clause"])
    # The sentences and the copyright holder are fictional.
    bsd3 = bsd3.replace("the copyright holder", "Acme")
    reserved = {"All-Rights-Reserved": "all rights reserved"}
    mit = {"MIT": "licensed under the MIT License"}
    cases = {
        "This project is licensed under the MIT License.": mit,
        "Copyright 2020 Acme Inc, all rights reserved.": reserved,
        "By Acme, all rights reserved, but licensed under the MIT License for now": reserved
        | mit,
        "« İİ 😀 v2.0 at https://a.example is released under the GPLv3 too": {
            "GPL-3.0": "released under the GPLv3"
        },
        f"{prose(1, 300)} {bsd2} {bsd3}": {"BSD-2-Clause": bsd2, "BSD-3-Clause": bsd3},
        f"{bsd3} {bsd2} {prose(2, 300)}": {"BSD-2-Clause": bsd2, "BSD-3-Clause": bsd3},
        f"{prose(3, 300)} {bsd2} {bsd2} {bsd2}": {"BSD-2-Clause": bsd2},
        "and all rights reserved " * 10_000: reserved,
    }
    assert find_license_passages(spark, cases) == list(cases.values())


def test_sliding_window_avoids_false_positives_and_false_negatives(spark):
    truncated_mit = " ".join(LICENSE_TEXTS["MIT"].split()[:125])
    # The sentences and the copyright holder are fictional.
    cases = {
        "This work is licensed under the rules of the city that it was made in.": [],
        "Nobody knows what the old taxis were licensed under the": [],
        "This work is licensed under the terms of the MIT license.": ["MIT"],
        "This work is licensed under the Creative Commons Attribution 4.0 International License.": [
            "CC-BY-4.0"
        ],
        f"By Acme, all rights reserved, {truncated_mit}": [
            "All-Rights-Reserved",
            "MIT",
        ],
    }
    assert list(map(sorted, find_license_passages(spark, cases))) == list(
        cases.values()
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_size_filter_preserves_all_matches(spark, threshold):
    rng = random.Random(0)
    words = prose(0, 40).split()
    templates = [(f"t{n:02}", " ".join(words[:n])) for n in (3, 7, 11, 16, 31)]
    texts = [
        " ".join(word for word in words[: 1 + n % 40] if rng.random() > n / 800)
        for n in range(300)
    ]

    def get_candidate_passages(text, window_size):
        bigrams = list(pairwise(text.split()))
        return [
            set(bigrams),
            *(
                set(bigrams[start : start + window_size])
                for start in range(len(bigrams) - window_size + 1)
            ),
        ]

    def find_best_match(text):
        candidates = (
            (
                2
                * len(passage_bigrams & template_bigrams)
                / (len(passage_bigrams) + len(template_bigrams)),
                name,
            )
            for name, template_bigrams in (
                (name, set(pairwise(template.split()))) for name, template in templates
            )
            for passage_bigrams in get_candidate_passages(text, len(template_bigrams))
        )
        return max(
            (candidate for candidate in candidates if candidate[0] >= threshold),
            default=(None, None),
        )

    rows = scan_licenses(
        documents(spark, list(enumerate(texts))), templates, threshold
    ).collect()
    assert [(row.dice, row.license) for row in sorted(rows)] == list(
        map(find_best_match, texts)
    )


def test_edge_case_rows_have_no_license_and_preserve_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, edge_case_rows()))
    scanned_df = scan_licenses(docs_df.selectExpr("*", "1 as License"))
    assert to_multiset(scanned_df.collect()) == to_multiset(
        (*row, None, None, []) for row in docs_df.collect()
    )
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ParameterError):
        scan_licenses(docs_df, [("one", "word")])


def test_detects_all_notices_in_provided_documents(spark, data_root):
    license_by_keyword = {
        "MIT": "MIT",
        "Apache": "Apache-2.0",
        "GNU": "GPL-3.0",
        "BY-NC": "CC-BY-NC-4.0",
    }
    license_by_keyword = {
        f" {keyword} ": name for keyword, name in license_by_keyword.items()
    } | {" rights ": "All-Rights-Reserved"}
    expected = {
        (row["doc_id"], name)
        for row in pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist()
        for keyword, name in license_by_keyword.items()
        if keyword in row["text"]
    }
    rows = license_findings(spark, data_root / "sf0.01").collect()
    assert {
        (row.doc_id, finding.license) for row in rows for finding in row.findings
    } == expected
