"""Tests for secret scanning. All credentials are synthetic, built from random characters."""

import random
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import expr, lit

from houselights.llm import trees
from houselights.llm.queries import secret_report
from houselights.llm.secret_scan import (
    explode_findings,
    scan_secrets,
    train_secret_model,
)
from tests.llm.corpus import (
    sort_rows,
    land,
    prose,
    table,
    add_conflicting_columns,
    build_rows_with_edge_cases,
)
from tests.support import get_physical_plan

HEX = "0123456789abcdef"
MIXED = string.ascii_letters + string.digits


def generate_random_string(rng, alphabet, length):
    return "".join(rng.choices(alphabet, k=length))


def test_detects_unseen_secrets_with_few_false_positives(spark):
    rng, secrets, non_secrets = random.Random(1), [], []
    for _ in range(25):
        key = generate_random_string(rng, MIXED, 28)
        digest = generate_random_string(rng, HEX, 36)
        secrets += [
            (f"export SERVICE_TOKEN={key}", "ops/run.sh"),
            (f'signing_secret: "{digest}"', "forum"),
            (f"we leaked ghp_{generate_random_string(rng, MIXED, 36)} there", None),
            (f"mysql://root:{generate_random_string(rng, MIXED, 14)}@db", "app/db.go"),
        ]
        non_secrets += [
            (f"merged in commit {digest}", "forum"),
            (f'token = "{key}"', "tests/auth_test.go"),
            (
                f"api_key = {rng.choice(['replace_with_your_key', 'x' * 24])}",
                "app/db.go",
            ),
            (f"call createDefaultSessionManager{rng.randrange(9)} first", "forum"),
        ]
    rows = [
        (doc_id, f"{prose(rng, 9)} {text} {prose(rng, 9)}", "en", path)
        for doc_id, (text, path) in enumerate(secrets + non_secrets)
    ]
    findings = explode_findings(
        scan_secrets(table(spark, rows), path_col="source")
    ).collect()
    flagged_ids = {row.doc_id for row in findings if row.is_secret}
    assert {row.doc_id for row in findings} == set(range(200))
    assert all(
        rows[row.doc_id][1][row.start : row.end] == row.value for row in findings
    )
    assert (
        len(flagged_ids & set(range(100))) >= 95
        and len(flagged_ids - set(range(100))) <= 5
    )


def test_flags_private_keys_and_short_passwords_but_not_public_keys_or_identifiers(
    spark,
):
    body = generate_random_string(random.Random(4), MIXED + "+/", 64)
    cases = {
        f"-----BEGIN RSA PRIVATE KEY-----\n{body}": True,
        f"-----BEGIN RSA PUBLIC KEY-----\n{body}": False,
        "password=vruknaz7": True,
        "The key: patience and practice.": False,
        "Password: required": False,
        "np.arange(len(key), dtype=np.int32)": False,
        "help=SUPPRESS_HELP": False,
    }
    findings = explode_findings(scan_secrets(table(spark, enumerate(cases))))
    assert sort_rows(findings.select("doc_id", "is_secret")) == list(
        enumerate(cases.values())
    )


def detect_secrets(spark, texts):
    findings = explode_findings(scan_secrets(table(spark, enumerate(texts)))).collect()
    for row in findings:
        text = texts[row.doc_id]
        assert row.value == text[row.start : row.end]
        assert (row.before, row.after) == (
            text[: row.start][-40:],
            text[row.end :][:40],
        )
    return sort_rows((row.doc_id, row.value) for row in findings if row.is_secret)


def test_context_window_spans_long_identifiers_and_other_candidates(spark):
    # The key and password are synthetic.
    key = generate_random_string(random.Random(5), MIXED + "+/", 40)
    password = "k3Vq9xTz1b"
    cases = [
        ("AWS_SECRET_ACCESS_KEY={}", key),
        ("aws_secret_access_key = {}", key),
        ("DATABASE_PASSWORD={}\nDATABASE_HOST_NAME=localhost", password),
    ]
    for multibyte_padding in ("é" * 90, "漢" * 60, "\U0001f3ad" * 50):
        cases += [
            (
                f"{multibyte_padding} DATABASE_PASSWORD={{}} {multibyte_padding}",
                password,
            )
        ]
    texts = [template.format(value) for template, value in cases]
    assert detect_secrets(spark, texts) == sort_rows(
        enumerate(value for _, value in cases)
    )


def test_multiline_private_key_is_a_single_span(spark):
    # The keys are synthetic, built from random characters.
    rng = random.Random(6)
    lines = [generate_random_string(rng, MIXED + "+/", 64) for _ in range(400)] + [
        "q3Zx9w=="
    ]
    headers = [
        "Proc-Type: 4,ENCRYPTED",
        f"DEK-Info: AES-128-CBC,{generate_random_string(rng, HEX, 32)}",
        "",
    ]
    keys = [
        ("RSA PRIVATE KEY", "\n", lines[-26:]),
        ("EC PRIVATE KEY", "\r\n", lines[-3:]),
        ("OPENSSH PRIVATE KEY", "\n    ", lines),
        ("PRIVATE KEY", "\\n", lines[-26:]),
        ("RSA PRIVATE KEY", "\n", headers + lines[-26:]),
        ("PGP PRIVATE KEY BLOCK", "\n", lines[-50:]),
        ("PUBLIC KEY", "\n", lines[-7:]),
        ("CERTIFICATE", "\n", lines[-20:]),
    ]
    texts, expected = [], []
    for doc_id, (kind, separator, body) in enumerate(keys):
        texts += [
            separator.join(
                ["é", f"-----BEGIN {kind}-----", *body, f"-----END {kind}-----", "bye"]
            )
        ]
        expected += [(doc_id, separator.join(body))] if "PRIVATE" in kind else []
    truncated_key = "\n".join(lines)[:330]
    texts += [f"-----BEGIN PRIVATE KEY-----\n{truncated_key}"]
    assert detect_secrets(spark, texts) == sort_rows(
        [*expected, (len(keys), truncated_key)]
    )


def test_extracts_full_assigned_values_and_nested_secrets(spark):
    # The passwords and key are synthetic.
    key = generate_random_string(random.Random(7), MIXED, 36)
    cases = [
        ('password = "{}"', "P@ssw0rd2024x"),
        ("password={} next", "Tr0u&b4dor93"),
        ("password={}", "k3Vq9x?Tz1b"),
        ("password =  {}", "k3Vq9xTz1b"),
        ("password:\t{}", "k3Vq9xTz1b"),
        ("'password' => '{}',", "k3Vq9xTz1b"),
        ("password={}", "7731904482cbb50927"),
        ("password=>{}", "k3Vq9xTz1b"),
        ('password = "{}"', 'k3V q9\\"xT=z1b'),
        ('login={{"user":"bob","password":"{}"}}', "P@ssw0rd2024x"),
        ("note: password={}", "Tr0u&b4dor93"),
        ('dsn = "Server=db;Password={};Timeout=5"', "P@ssw0rd2024x"),
        ("DATABASE_URL=postgres://app:{}@db/shop", "P@ssw0rd2024x"),
        ("url=https://shop.example/?access_token={}&page=2", key),
        ('message: "we leaked {} there"', f"ghp_{key}"),
    ]
    non_secrets = ['password = "Enter your password"', "password = read_secret(user)"]
    texts = [template.format(value) for template, value in cases]
    assert detect_secrets(spark, texts + non_secrets) == sort_rows(
        enumerate(value for _, value in cases)
    )


def test_model_trained_on_reviewed_findings_suppresses_false_positives(spark):
    rng = random.Random(2)
    texts = [
        f"token={generate_random_string(rng, HEX, 24 if i % 2 else 40)}"
        for i in range(200)
    ]
    documents = table(spark, enumerate(texts))
    findings = explode_findings(scan_secrets(documents.where("doc_id < 120")))
    model = train_secret_model(
        findings.withColumn("is_secret", expr("doc_id % 2 = 0")), 9, 3
    )
    holdout = explode_findings(scan_secrets(documents.where("doc_id >= 120"), model))
    assert sort_rows(holdout.where("is_secret").select("doc_id")) == sort_rows(
        zip(range(120, 200, 2))
    )
    with pytest.raises(ValueError, match="both"):
        train_secret_model(findings.withColumn("is_secret", lit(True)))


def test_report_has_one_row_per_document_without_python_udfs_or_shuffle(
    spark, tmp_path
):
    line = f'\U0001f3ad token = "{generate_random_string(random.Random(3), HEX, 40)}"\n'
    rows = build_rows_with_edge_cases([line, line * 5000])
    report = secret_report(
        spark, land(tmp_path, documents=add_conflicting_columns(table(spark, rows)))
    )
    report_rows = report.collect()
    expected = [(doc_id, (text or "").count("token")) for doc_id, text in rows]
    assert sort_rows((row.doc_id, row.n_secrets) for row in report_rows) == sort_rows(
        expected
    )
    assert {row.spans for row in report_rows if row.doc_id == 0} == {"11:51"}
    assert "Python" not in get_physical_plan(
        report
    ) and "Exchange" not in get_physical_plan(report)


def test_ensemble_sql_matches_model_predictions(spark):
    points = spark.range(300).selectExpr(
        "array(rand(1), rand(2) / 1e6) AS features", "id AS draw"
    )
    label = expr("double(features[0] > features[1] * 1e6)")
    sample = trees.sample_training_examples(points.withColumn("label", label), 200)
    for estimator in (
        RandomForestClassifier(numTrees=1),
        GBTRegressor(maxIter=3, maxDepth=3),
    ):
        model = estimator.setFeaturesCol("vector").fit(sample)
        prediction_sql = trees.ensemble_sql(model.trees, model.treeWeights)
        errors = (
            model.transform(sample)
            .selectExpr(f"abs(prediction - {prediction_sql})")
            .collect()
        )
        assert len(errors) == 200 and max(errors)[0] < 1e-12
