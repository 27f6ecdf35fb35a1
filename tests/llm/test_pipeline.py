"""End-to-end pipeline tests and empty-input tests for all reports. The email address is synthetic."""

import inspect
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error
from tokenizers import Tokenizer

import corpus_pipeline
from houselights.llm import queries
from houselights.session import materialise
from tests.llm.corpus import (
    sort_rows,
    junk,
    land,
    prose,
    table,
    add_conflicting_columns,
)
from tests.support import get_physical_plan

REPORT_QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if name.endswith("_report") or function is queries.nearest_embeddings
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return land(
        tmp_path_factory.mktemp("empty"),
        documents=table(spark, []),
        labels=spark.createDataFrame([], "doc_id bigint, quality int"),
        embeddings=spark.createDataFrame([], "vec_id bigint, embedding array<float>"),
        pages=spark.createDataFrame([], "page_id bigint, url string, html string"),
    )


@pytest.mark.parametrize(
    "job", [*REPORT_QUERIES, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(("n_files", "is_shuffled"), [(1, True), (4, False)])
def test_repartitions_only_when_corpus_has_too_few_files(
    spark, tmp_path, n_files, is_shuffled
):
    rng = random.Random(1)
    texts = pa.table({"text": [rng.randbytes(5000).hex() for _ in range(1000)]})
    pq.write_to_dataset(
        texts,
        tmp_path / "documents.parquet",
        max_rows_per_file=1000 // n_files,
        row_group_size=250,
    )
    documents = queries.read_documents(spark, str(tmp_path))
    assert ("Exchange" in get_physical_plan(documents)) == is_shuffled
    assert sort_rows(documents) == sort_rows(zip(texts["text"].to_pylist()))


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    clean = [(i, prose(rng, 80 + i), "en", "ab"[i % 2]) for i in range(120)]
    clean += [(120, f"{prose(rng)} Ask ada@mail.example now.", "en", "a")]
    clean += [(None, prose(rng), None, None), (121, prose(rng, 20_000), "en", "b")]
    duplicates = [
        clean[0],
        (130, clean[1][1], "en", "a"),
        (131, f"{clean[-1][1]} More.", "en", "a"),
    ]
    low_quality = [(i, junk(rng), "en", "a") for i in range(200, 260)] + [
        (300, None),
        (301, ""),
    ]
    labels = [(i, int(i < 200)) for i in (*range(80), *range(200, 240))]
    docs = add_conflicting_columns(table(spark, clean + duplicates + low_quality))
    data_dir = land(
        tmp_path, labels=spark.createDataFrame(labels, "doc_id bigint, quality int")
    )

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].columns == docs.columns
        results.append(materialise(stage(spark, results[-1], data_dir)))
    filtered, deduplicated, redacted, mixed, encoded = (
        df.collect() for df in results[1:]
    )

    assert sort_rows(row[:4] for row in filtered) == sort_rows(clean + duplicates)
    assert sort_rows(row[:4] for row in deduplicated) == sort_rows(clean)
    expected_texts = {
        doc_id: text.replace("ada@mail.example", "[EMAIL]")
        for doc_id, text, *_ in clean
    }
    assert {row.doc_id: row.text for row in redacted} == expected_texts
    assert all(row.n_chars == len(row.text) for row in redacted)

    word_counts = Counter(row.source for row in mixed for _ in row.text.split())
    assert word_counts["a"] / word_counts["b"] == pytest.approx(5 / 2, rel=0.35)
    tokenizer = Tokenizer.from_file(queries.default_vocabulary())
    expected = [
        (row.doc_id, tokenizer.encode(expected_texts[row.doc_id]).ids) for row in mixed
    ]
    assert sort_rows(row[:2] for row in encoded) == sort_rows(expected)


def test_resumes_after_failure_and_recomputes_when_corpus_changes(
    spark, tmp_path, monkeypatch, capsys
):
    documents = table(spark, [(1, "one"), (2, "two"), (3, "three")])
    calls = []
    corpus_dir = land(tmp_path / "corpus", documents=documents, labels=spark.range(1))

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.where("doc_id > 1")

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        if len(calls) == 2:
            return docs.withColumn("text", raise_error(lit("stopped")).cast("string"))
        return docs.where("doc_id > 2")

    def run_and_get_counts():
        corpus_pipeline.main(["--data", corpus_dir, "--work", str(tmp_path / "work")])
        return [
            int(line.split("\t")[1]) for line in capsys.readouterr().out.splitlines()
        ]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda cores: spark)
    with pytest.raises(Exception, match="stopped"):
        run_and_get_counts()
    assert run_and_get_counts() == run_and_get_counts() == [2, 1]
    assert calls == ["first", "second", "second"]

    documents.write.parquet(f"{corpus_dir}/documents.parquet", mode="append")
    assert run_and_get_counts() == [4, 2]
