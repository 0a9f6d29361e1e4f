"""Tests for licence detection and inheritance on a synthetic file tree."""

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import generate_text
from tests.support import assert_rows_equal, create_df, get_executed_plan
from tierlake.llm import licenses
from tierlake.llm.license_templates import NOTICES, PROPRIETARY, TEMPLATES
from tierlake.llm.licenses import UNKNOWN, scan_licenses

FILES_SCHEMA = "path string, text string, license string, file string, `a.b` int"

GPL_HEADER = """/*
 * Copyright (C) 2019 Example Person. All rights reserved.
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
int main() {}"""

# Each row is (path, text, expected licence, expected origin, expected licence file).
FILE_TREE = [
    (
        "a/LICENSE",
        f"Copyright (c) 2020 Example\n\n{NOTICES['MIT']}\n\nNo warranty.",
        "MIT",
        "own",
        None,
    ),
    ("a/x.py", generate_text(1, 50), "MIT", "inherited", "a/LICENSE"),
    ("a/x.py", generate_text(1, 50), "MIT", "inherited", "a/LICENSE"),
    ("a/b/c/deep.py", None, "MIT", "inherited", "a/LICENSE"),
    ("a/b/main.c", GPL_HEADER, "GPL-2.0", "own", None),
    (
        "a/b/tagged.py",
        "# SPDX-License-Identifier: BSD-3-Clause\nx = 1",
        "BSD-3-Clause",
        "own",
        None,
    ),
    ("a/lib/COPYING.txt", NOTICES["LGPL-2.1"], "LGPL-2.1", "own", None),
    ("/a//lib/y/z.c", "", "LGPL-2.1", "inherited", "a/lib/COPYING.txt"),
    ("a/library/z.c", "", "MIT", "inherited", "a/LICENSE"),
    ("a/vendor/Licence.md", "Ask us first.", UNKNOWN, "own", None),
    (
        "a/vendor/v.c",
        "The fishing licence of the captain had expired.",
        UNKNOWN,
        "inherited",
        "a/vendor/Licence.md",
    ),
    (
        "b/long.txt",
        f"{generate_text(2, 9000)}\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "own",
        None,
    ),
    (
        "b/gpl.txt",
        "This work is licensed under the GNU General Public License, version 3.",
        "GPL-3.0",
        "own",
        None,
    ),
    (
        "b/closed.txt",
        f"{generate_text(3, 30)}\nAll rights reserved.",
        PROPRIETARY,
        "own",
        None,
    ),
    (
        "b/other.txt",
        "Licensed under the Frobnicator Community License.",
        None,
        None,
        None,
    ),
    ("a/src/license.py", "import sys", "MIT", "inherited", "a/LICENSE"),
    ("a/src/license_check.go", "package main", "MIT", "inherited", "a/LICENSE"),
    ("c/LICENSE-APACHE-2.0", NOTICES["Apache-2.0"], "Apache-2.0", "own", None),
    ("c/x.py", "x = 1", "Apache-2.0", "inherited", "c/LICENSE-APACHE-2.0"),
    ("top.txt", generate_text(4, 30), None, None, None),
    (None, "Released under the MIT License.", "MIT", "own", None),
    (None, None, None, None, None),
]


def files(spark, rows):
    return create_df(
        spark, [(row[0], row[1], "stale", "kept", 1) for row in rows], FILES_SCHEMA, 3
    )


def test_files_use_own_notice_or_inherit_from_nearest_directory(spark):
    result_df = scan_licenses(files(spark, FILE_TREE))
    assert_rows_equal(
        result_df.select("path", "license", "origin", "license_file", "file"),
        [(r[0], *r[2:], "kept") for r in FILE_TREE],
    )


def test_supports_custom_templates_and_root_license_file(spark):
    templates = [
        ("House", "Use this under our house licence"),
        ("Other", "Entirely different licence terms"),
    ]
    rows = [
        ("LICENSE", "Use this under our house licence."),
        ("x/y.txt", "text"),
        ("z.txt", "text"),
    ]
    result_df = scan_licenses(files(spark, rows), templates)
    assert_rows_equal(
        result_df.select("path", "license", "score"),
        [(row[0], "House", 1.0) for row in rows],
    )


def test_matches_templates_without_license_keywords_and_breaks_ties_by_name_descending(
    spark,
):
    templates = [
        ("A", "Frei nutzbar für alle"),
        ("B", "Frei nutzbar für alle"),
        ("C", "Ganz anderes"),
    ]
    result_df = scan_licenses(
        files(spark, [("x.c", "int x;\n// frei nutzbar für alle")]), templates
    )
    assert_rows_equal(result_df.select("license", "score"), [("B", 1.0)])


@pytest.mark.parametrize("threshold", [0.35, 0.6])
def test_pruned_search_matches_brute_force_cosine_similarity(spark, threshold):
    def count_terms(text):
        normalized = re.sub(
            r"\bv(?=\d)|(?<=\d)\.0\b", "", text.lower().replace("licenc", "licens")
        )
        words = re.findall(r"[^\W\d_]+|\d+(?:\.\d+)*", normalized)
        return Counter([*words, *map(" ".join, zip(words, words[1:]))])

    def compute_tfidf(text):
        weights = {
            term: (1 + math.log(count))
            * math.log((len(TEMPLATES) + 1) / (doc_freq[term] + 0.5))
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    doc_freq = Counter(term for _, text in TEMPLATES for term in count_terms(text))
    rng = random.Random(1)
    template_vectors = [(name, compute_tfidf(text)) for name, text in TEMPLATES]
    # Deliberately corrupt each notice by dropping about 20% of its words.
    lines = [
        " ".join(word for word in text.split() if rng.random() < 0.8)
        for _, text in TEMPLATES
    ]
    expected = []
    for i, vector in enumerate(map(compute_tfidf, lines)):
        scores = (
            (name, round(sum(w * other.get(t, 0) for t, w in vector.items()), 9))
            for name, other in template_vectors
        )
        matches = [
            (name != PROPRIETARY, score, name)
            for name, score in scores
            if score >= threshold
        ]
        expected.append((f"{i}.c", *max(matches, default=[None] * 3)[1:]))
    result_df = scan_licenses(
        files(spark, [(f"{n}.c", line) for n, line in enumerate(lines)]),
        threshold=threshold,
    )
    assert_rows_equal(result_df.select("path", "score", "license"), expected)
    assert 0 < sum(row[1] is None for row in expected) < len(lines) / 2


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(files(spark, [])).count() == 0


def test_matches_near_duplicate_notices_without_join_or_explode(spark):
    rows = [(f"{i}", f"{NOTICES['MIT']} Holder {i}") for i in range(100, 140)]
    passages_df = create_df(spark, rows, "digest string, passage string")
    matches_df = licenses._find_best_matches(
        passages_df,
        licenses._index(spark, TEMPLATES),
        len(TEMPLATES),
        licenses.THRESHOLD,
    )
    assert_rows_equal(
        matches_df.select("digest", "match.license"),
        [(digest, "MIT") for digest, _ in rows],
    )
    assert not re.search("Join|Generate", get_executed_plan(matches_df))
