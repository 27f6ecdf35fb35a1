"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np

from houselights.llm import pii
from houselights.llm.queries import personal_data_report
from tests.llm.corpus import (
    sort_rows,
    land,
    prose,
    table,
    add_conflicting_columns,
    build_rows_with_edge_cases,
)
from tests.support import get_physical_plan


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(digits(value)[::-1])
    )
    return 16 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


HIGH_CONFIDENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(digits(value)) <= 15,
    ),
}

REDACTION_CASES = {
    "Écris à ada.l@mail.example, \U0001f3ad 10.0.0.255!": "Écris à [EMAIL], \U0001f3ad [IP]!",
    "Please phone us on 312-555-0142 today": "Please phone us on [PHONE] today",
    "Their SSN is 219-09-9999.": "Their SSN is [SSN].",
    "it was 312-555-0142 or 219-09-9999 then": "it was [PHONE] or [SSN] then",
    "Send it to DE89370400440532013000 soon": "Send it to [IBAN] soon",
    "ask bob [at] mail [dot] example": "ask [EMAIL]",
    "It came from 2001:db8:85a3::7334 at night": "It came from [IP] at night",
    "Amex 3782 822463 10005 was used": "Amex [CARD] was used",
    "both 4111111111111111 5555555555554444 work": "both [CARD] [CARD] work",
    "see 38.211.12.43 4111111111111111 there": "see [IP] [CARD] there",
    # The digits also pass the Luhn check with the leading 42, so the IP and card spans overlap.
    "see 38.211.12.42 4111111111111111 there": "see [IP] there",
    "so +1 (826) 555-4081 190.137.223.204 du": "so [PHONE] [IP] du",
    "+441632960961@mail.example": "[EMAIL]",
}

PII_FREE_TEXTS = (
    "Your order number is 312-555-0142.",
    "On 2024-05-17 at 10:30:15 we sold 2 500 000 tickets.",
    "The id 4111111111111112 and 999.1.2.3 mean nothing; nor does Version 2.0.",
    "ISBN 9780306406157, from 1998-2004",
    "It came out as 1.230000071797338 again.",
    "We met at noon dot on, a @ b.",
    prose(random.Random(1)),
)


def test_high_confidence_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(2)
    fragments = (
        "a@b.c _d @ . - + ( ) é \U0001f3ad 1 0255 256 1.2.3.4 +1 555-0142".split()
    )
    fragments += ["4111111111111111", " ", " ", "\n"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    rows = build_rows_with_edge_cases(texts)

    def compute_reference_spans(text):
        spans_by_kind = {
            kind: [f"{kind}:{m.start()}:{m.end()}" for m in matches if is_valid(m[0])]
            for kind, (pattern, is_valid) in HIGH_CONFIDENCE_PII_RULES.items()
            for matches in [re.finditer(pattern, text) if text in texts else ()]
        }
        return list(map(len, spans_by_kind.values())), sum(spans_by_kind.values(), [])

    report = personal_data_report(
        spark, land(tmp_path, documents=add_conflicting_columns(table(spark, rows)))
    )
    report_rows = report.collect()
    text_by_id = dict(rows)
    assert sort_rows((row.doc_id,) for row in report_rows) == sort_rows(
        row[:1] for row in rows
    )
    for row in report_rows:
        counts, spans = compute_reference_spans(text_by_id[row.doc_id])
        assert list(row[1:6]) == [
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        ]
        assert [span for span in row.spans.split(",") if span in spans] == spans
    assert "Python" not in get_physical_plan(
        report
    ) and "Exchange" not in get_physical_plan(report)


def test_redacts_unseen_pii_without_false_positives(spark):
    rows = build_rows_with_edge_cases([*REDACTION_CASES, *PII_FREE_TEXTS])
    documents = add_conflicting_columns(table(spark, rows))
    redacted = pii.redact_personal_data(documents)
    assert redacted.columns == documents.columns
    assert sort_rows(redacted.select("doc_id", "text")) == sort_rows(
        (doc_id, REDACTION_CASES.get(text, text)) for doc_id, text in rows
    )


def test_fully_redacts_long_texts_with_many_matches(spark):
    cases = {
        "é a@b.example " * 20_000: "é [EMAIL] " * 20_000,
        "a" * 300_000 + " @": "a" * 300_000 + " @",
        "7" * 300_000: "7" * 300_000,
        "1 " * 100_000: "1 " * 100_000,
        "a@" + "b." * 100_000: "[EMAIL].",
    }
    redacted = pii.redact_personal_data(table(spark, enumerate(cases)))
    assert sort_rows(redacted.select("doc_id", "text")) == list(
        enumerate(cases.values())
    )


def test_threshold_increases_until_target_precision_is_met():
    scores = np.array([0.2, 0.55, 0.625, 0.7, 0.9])
    labels = np.array([1, 1, 0, 1, 1])
    assert pii.find_threshold_for_precision(scores, labels, 0.7) == 0.5
    assert pii.find_threshold_for_precision(scores, labels, 0.9) == 0.63


def test_only_high_confidence_spans_bypass_thresholds(spark):
    reject_all_model = pii.PiiModel(
        pii.starter_model(spark).probability, dict.fromkeys(pii.PII_KINDS, 1.1)
    )
    documents = table(spark, [(1, "call 312-555-0142 or a@b.example")])
    for model, kinds in ((None, ["phone", "email"]), (reject_all_model, ["email"])):
        assert (
            pii.find_personal_data(documents, model).select("spans.kind").first().kind
            == kinds
        )
