"""Queries that run each operator on a full corpus table and return a compact per-row report.

The corpus directory holds ``documents``, ``labels``, ``embeddings`` and ``pages`` as
``<name>.parquet``. Reports contain counts and digests instead of text, so runs are cheap to compare.
"""

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha1,
    sha2,
    size,
    sort_array,
    transform,
)

from houselights.domain import DEFAULT_AS_OF
from houselights.llm import bpe, maxscore, pii, warc
from houselights.llm.cotraining import score_quality
from houselights.llm.license_templates import MENTIONS
from houselights.llm.licenses import scan_licenses
from houselights.llm.mixing import plan_mix
from houselights.llm.quality_rules import evaluate_quality_rules
from houselights.llm.secret_scan import scan_secrets
from houselights.llm.simhash import near_duplicate_groups
from houselights.operators.series import with_row_number, text_range_bucket
from houselights.session import new_intermediate_path, materialise
from houselights.sources.files import FileSystemClient

# Minimum bytes of compressed text per task, and the typical size of a Parquet row group.
_TASK_BYTES = 1 << 20
_ROW_GROUP_BYTES = 1 << 27

# Brute-force DuckDB reference query for `nearest_embeddings`, used by the tests.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.weights, c.weights)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER best)::INTEGER AS rank, vec_id, score
FROM scores
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 10
"""

# Expected output of `archive_report`, computed directly from the pages without writing an archive.
ARCHIVE_REPORT_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), ranked AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS last_id,
        strlen(payload) >= 1000 AND page_id IS DISTINCT FROM last_id AS is_revisit
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    IF(is_revisit, 'revisit', 'response') AS record_type, IF(is_revisit, last_id, NULL) AS refers_to
FROM ranked
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if its file layout would leave most cores idle.

    Each row group is read by a single task, however expensive its texts are to process. A table
    with enough files or row groups for half of the cores is never shuffled.
    """
    documents = read_table(spark, data_dir, "documents")
    n_files, n_bytes = FileSystemClient(spark).extent(f"{data_dir}/documents.parquet")
    n_splits = max(n_files, n_bytes // _ROW_GROUP_BYTES)
    n_tasks = min(spark.sparkContext.defaultParallelism, n_bytes // _TASK_BYTES)
    return documents.repartition(n_tasks) if n_tasks > 2 * n_splits else documents


def default_vocabulary() -> str:
    """Return the path of the BPE vocabulary with end-of-word markers, under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def rotating_weights(sources: DataFrame) -> DataFrame:
    """Assign the weights 5, 2 and 1 round-robin to the sources, ordered by name with nulls last."""
    numbered = with_row_number(
        sources, [], ["source"], text_range_bucket("source"), "place"
    )
    return numbered.withColumn("weight", expr("array(5, 2, 1)[(place - 1) % 3]"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses. The base columns cover only name mentions of four licenses.

    ``labels`` also includes notices and full texts, and ``score`` is the fraction of words matched.
    """

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    mentions = F.filter("matches", lambda match: match["label"].isin(*dict(MENTIONS)))
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(mentions).cast("bigint").alias("n_base"),
        array_min(mentions["start"]).alias("first_word"),
        array_max(mentions["start"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        col("coverage").alias("score"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's candidate count, secret count and secret offsets, omitting the values.

    The ``source`` column is used as the document's path.
    """
    secrets = F.filter("findings", lambda finding: finding["is_secret"])
    offsets = transform(
        secrets, lambda finding: concat_ws(":", finding["start"], finding["end"])
    )
    return scan_secrets(read_documents(spark, data_dir), path_col="source").select(
        "doc_id",
        size("findings").cast("bigint").alias("n_candidates"),
        size(secrets).cast("bigint").alias("n_secrets"),
        coalesce(array_max("findings.score"), lit(0.0)).alias("score"),
        array_join(offsets, ",").alias("spans"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex fingerprint and the minimum id among its near duplicates."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of high quality, co-training a classifier on this corpus."""
    return score_quality(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product of every 100th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", maxscore.quantise("embedding").alias("vector")
    )
    return maxscore.top_k(vectors.where("vec_id % 100 = 0"), vectors)


def token_report(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    documents = read_documents(spark, data_dir)
    ids = array_join(col("token_ids").cast("array<string>"), " ")
    return bpe.encode(
        documents, vocabulary or default_vocabulary(), with_decoded=True
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans. The counts and digest cover only ``is_certain`` spans."""

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def format_span(span: Column) -> Column:
        return concat_ws(":", span["kind"], span["start"], span["end"])

    def format_spans(spans: Column) -> Column:
        by_kind = concat(*[filter_by_kind(spans, kind) for kind in pii.PII_KINDS])
        return array_join(transform(by_kind, format_span), ",")

    certain_spans = F.filter("spans", lambda span: span["is_certain"])
    counts = [
        size(filter_by_kind(certain_spans, kind)).cast("bigint").alias(f"n_{kind}")
        for kind in ("email", "ip", "card", "phone")
    ]
    return pii.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *counts,
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def archive_report(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None = None,
    captured_at: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and report each payload's size and digest.

    Without `archive_dir`, the archives are temporary and last only as long as the application.
    """
    archive_dir = archive_dir or new_intermediate_path(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir, captured_at)
    payload_cols = {"payload_bytes": length("payload").cast("bigint")}
    payload_cols["payload_digest"] = sha1("payload")
    records = warc.read_archives(spark, archive_dir).withColumns(payload_cols)
    records = records.select(
        "page_id", "record_id", "record_type", "refers_to", *payload_cols
    )
    return warc.resolve_revisits(materialise(records), *payload_cols).select(
        "page_id", *payload_cols, "record_type", col("original_id").alias("refers_to")
    )


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document for a mix the size of the corpus."""
    mix_plan = plan_mix(read_documents(spark, data_dir), rotating_weights)
    return mix_plan.withColumn("taken", col("copies") * col("size")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text counts and whether it is kept.

    Regardless of its group's fences, a document fails with under 10 words or over 20% repeated words.
    """
    return (
        evaluate_quality_rules(read_documents(spark, data_dir))
        .withColumn(
            "base_failed", expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "passed AND NOT base_failed AS kept",
            "array_join(failed_rules, ',') AS failed_rules",
        )
    )
