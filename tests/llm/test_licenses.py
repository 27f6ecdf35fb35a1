"""Tests for license scanning, using reference regular expressions and modified license texts."""

import random
import re

import pytest

from houselights.llm.license_templates import MENTIONS
from houselights.llm.licenses import Automaton, scan_licenses
from houselights.llm.queries import license_report
from tests.llm.corpus import (
    sort_rows,
    land,
    table,
    add_conflicting_columns,
    build_rows_with_edge_cases,
)

ISC_LICENSE_TEXT = """Copyright (c) 2020, Made Up Ltd.
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND MADE UP LTD DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN
NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES
OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

EXPECTED_LICENSES = {
    ISC_LICENSE_TEXT: {"isc"},
    ISC_LICENSE_TEXT.replace("and/or", "and").partition("\n")[2]: {"isc"},
    ISC_LICENSE_TEXT.replace("is hereby granted", "is not hereby granted"): set(),
    ISC_LICENSE_TEXT.replace("any purpose", "any lawful purpose"): set(),
    ISC_LICENSE_TEXT.replace("THE AUTHOR", "very " * 13): set(),
    ISC_LICENSE_TEXT[:-30]: set(),
    "Licensed under the Apache License, Version 2.0.": {"apache", "apache-2.0"},
    "Released under the MIT licence": {"mit-notice"},
    "Licensed under CC BY-NC 4.0.": {"cc-by", "cc-by-nc-4.0"},
    "licensed under the GNU General Public License, version 3.": {"gpl", "gpl-3.0"},
    "We never liked the Apache License.": {"apache"},
    "Copyright 2021 Somebody. All rights\nreserved.": {"all-rights-reserved"},
}


@pytest.mark.parametrize(
    ("template", "pattern"),
    [
        ("a a", "aa"),
        ("a [[b [[c]] ]] a", "a(bc?)?a"),
        ("[[c]] a <<gap:1-3>> {{b|c a}} [[b]]", "c?a.{1,3}(b|ca)b?"),
        ("<<lead:0-2>> b <<tail:0-1>>", ".{0,2}b.?"),
    ],
)
def test_automaton_finds_maximal_matching_spans(template, pattern):
    rng = random.Random(1)
    automaton = Automaton(template)
    for _ in range(200):
        text = "".join(rng.choices("abc", k=12))
        spans = [
            (a, b)
            for b in range(13)
            for a in range(b)
            if re.fullmatch(pattern, text[a:b])
        ]
        maximal_spans = [
            (a, b) for a, b in spans if sum(c <= a and b <= d for c, d in spans) == 1
        ]
        assert list(automaton.matches([char.encode() for char in text])) == sorted(
            maximal_spans
        )


@pytest.mark.parametrize(
    "template", ["a [[b", "a ]]", "[[a]]", "a <<gap>>", "a {{b", ""]
)
def test_automaton_rejects_invalid_template(template):
    with pytest.raises(ValueError):
        Automaton(template)


def test_scan_allows_variation_only_in_marked_template_regions(spark):
    rows = (
        scan_licenses(table(spark, enumerate(EXPECTED_LICENSES)))
        .orderBy("doc_id")
        .collect()
    )
    assert [{match.label for match in row.matches} for row in rows] == list(
        EXPECTED_LICENSES.values()
    )
    assert [row.coverage for row in rows[:3]] == [1, 1, 0]


def test_license_report_counts_all_mentions(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        *"CC-BY cc by MIT_license mit license émit x".split(),
        "Apache\nLICENSE",
    ]
    fragments += ["GNU general public"]
    rows = build_rows_with_edge_cases(
        " ".join(rng.choices(fragments, k=40)) for _ in range(40)
    )

    def build_expected_row(doc_id, text):
        lowercase_text = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
        matches = [
            (i, label)
            for label, phrase in MENTIONS
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.lower().split()
        ]
        offsets = [i for i, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        offset_bounds = min(offsets, default=None), max(offsets, default=None)
        return doc_id, len(words), len(matches), *offset_bounds, labels

    report_df = license_report(
        spark, land(tmp_path, documents=add_conflicting_columns(table(spark, rows)))
    )
    report_rows = report_df.collect()
    assert sort_rows(row[:6] for row in report_rows) == sort_rows(
        build_expected_row(*row) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.base_labels in row.labels for row in report_rows
    )
