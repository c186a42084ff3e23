import math
import random
from collections import Counter

import pytest

from tests.comparing import values
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_DOCUMENTS, table
from wardledger.llm.licence_templates import ALL_RIGHTS_RESERVED, standard_templates
from wardledger.llm.licences import UNRECOGNISED, match_passages, scan_licences
from wardledger.session import create_small_dataframe

GPL_HEADER = """/* Copyright 2001 Made-up Ltd. All rights reserved.
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
int main() {}"""
NOTICES = {
    GPL_HEADER: "GPL-2.0",
    "# SPDX-License-Identifier: BSD-3-Clause\nimport os": "BSD-3-Clause",
    "Some words.\nThis project is released under the MIT licence.\nMore words.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    f"{LONG_TEXT}\nLicensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Copyright 2020 Somebody. All rights reserved.": ALL_RIGHTS_RESERVED,
    "Released under the Made-up License.": None,
    "Sie kommt mit dem Auto, but she has lost her driving licence on the way to work.": None,
}


def files(spark, rows):
    return table(spark, rows, "doc_id long, text string, path string")


def test_notices_and_all_templates_are_recognised(spark):
    expected = NOTICES | {
        text: licence for licence, text in values(standard_templates(spark))
    }
    result = scan_licences(files(spark, enumerate(expected)))
    assert values(result, "doc_id", "licence") == list(enumerate(expected.values()))


def test_files_inherit_from_the_nearest_licence_file(either_spark):
    cases_by_path = {
        "a/LICENSE": ("MIT License", "MIT", "a/LICENSE"),
        "a/b/c/deep.py": (None, "MIT", "a/LICENSE"),
        "/a//./license.py": ("", "MIT", "a/LICENSE"),
        "a/own.c": (GPL_HEADER, "GPL-2.0", "a/own.c"),
        "a/lib/COPYING.txt": ("ISC License", "ISC", "a/lib/COPYING.txt"),
        "a/lib/LICENSE-APACHE": (
            "Apache License 2.0",
            "Apache-2.0",
            "a/lib/LICENSE-APACHE",
        ),
        "a/lib/x/tie.py": ("pass", "ISC", "a/lib/COPYING.txt"),
        "a/library/y.py": ("pass", "MIT", "a/LICENSE"),
        "a/vendor/Licence.md": ("Ask us first.", UNRECOGNISED, "a/vendor/Licence.md"),
        "a/vendor/z.py": ("pass", UNRECOGNISED, "a/vendor/Licence.md"),
        "ab/other.py": ("pass", None, None),
        "top.py": ("pass", None, None),
    }
    rows = [(0, text, path) for path, (text, _, _) in cases_by_path.items()]
    for row in scan_licences(files(either_spark, rows)).collect():
        assert (row.licence, row.stated_in) == cases_by_path.pop(row.path)[1:]
        assert row.origin == {row.path: "own", None: "none"}.get(
            row.stated_in, "inherited"
        )
    assert not cases_by_path


def test_returns_one_row_per_edge_case_file(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "MIT License", "LICENSE")]
    result = values(scan_licences(files(spark, rows)), "doc_id", "licence")
    assert Counter(result) == Counter(
        (doc_id, None if path is None else "MIT") for doc_id, _, path in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(files(spark, [])).count() == 0


def test_cosine_similarities_match_brute_force(spark):
    rng = random.Random(4)
    templates = [
        (f"L{n % 4}", " ".join(rng.choices("abcdefghij", k=7))) for n in range(8)
    ]
    passages = [
        " ".join(rng.choices("abcdefghijxyz", k=rng.randrange(12))) for _ in range(150)
    ]

    def compute_tfidf(text):
        weights = {}
        for term, count in Counter(text.split()).items():
            doc_freq = len(
                {licence for licence, template in templates if term in template}
            )
            weights[term] = (1 + math.log(count)) * math.log(1 + 4 / (doc_freq or 4))
        return Counter(
            {term: w / math.hypot(*weights.values()) for term, w in weights.items()}
        )

    def cosine_similarity(left, right):
        return sum(
            weight * compute_tfidf(right)[term]
            for term, weight in compute_tfidf(left).items()
        )

    best_scores = [
        max(cosine_similarity(passage, text) for _, text in templates)
        for passage in passages
    ]
    matches = match_passages(
        create_small_dataframe(
            spark, enumerate(passages), "passage_id int, passage string"
        ),
        create_small_dataframe(spark, templates, "licence string, text string"),
        threshold=0.6,
    )
    expected = {
        passage_id: score
        for passage_id, score in enumerate(best_scores)
        if score >= 0.6
    }
    assert dict(values(matches, "passage_id", "found.cosine")) == pytest.approx(
        expected
    )
