"""From raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes a session, the output of the previous stage, and the corpus directory. All but the
last preserve the input columns. Null and blank texts are dropped in the first stage; see each
operator's docstring for how it handles nulls, duplicate rows and empty input.
"""

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from houselights.llm import bpe
from houselights.llm.cotraining import keep_good, train_quality_model
from houselights.llm.mixing import mix_sources
from houselights.llm.pii import redact_personal_data
from houselights.llm.queries import (
    default_vocabulary,
    read_documents,
    read_table,
    rotating_weights,
)
from houselights.llm.simhash import drop_near_duplicates
from houselights.session import build_session, new_intermediate_path
from houselights.sources.files import SUCCESS_MARKER_OPTIONS, FileSystemClient


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Co-train a quality classifier on the documents and labels, and drop the rows it rejects."""
    return keep_good(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    return redact_personal_data(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight. A document can appear up to three times with the same id."""
    return mix_sources(docs, rotating_weights, budget_share=1.0, max_copies=3)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count and the SHA-256 hash of the decoded text."""
    return bpe.encode(docs, default_vocabulary(), with_decoded=True).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii_redaction", redact),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str, work_dir: str) -> dict[str, str]:
    """Run the stages, write their output under `work_dir`, and return each stage's output path.

    Stages already completed for the same input are skipped. Every attempt writes to a new
    directory, so nothing is overwritten or deleted. The corpus is fingerprinted by each table's URI,
    file count and byte size; use a new `work_dir` after changing the stages or the vocabulary.
    """
    fs, output_dirs = FileSystemClient(spark), {}
    table_paths = [f"{sf_dir}/{name}.parquet" for name in ("documents", "labels")]
    fingerprint = repr([(fs.uri(path), fs.extent(path)) for path in table_paths])
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        prefix = f"{name}-{uuid.uuid5(uuid.NAMESPACE_URL, fingerprint).hex}-"
        if completed_dirs := fs.complete_folders(work_dir, prefix):
            output_dirs[name] = completed_dirs[0]
        else:
            output_dirs[name] = f"{work_dir}/{prefix}{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.options(**SUCCESS_MARKER_OPTIONS).parquet(
                output_dirs[name]
            )
        docs = spark.read.parquet(output_dirs[name])
        fingerprint = output_dirs[name].rpartition("/")[2]
    return output_dirs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, materializing each stage as Parquet.

    The output stays in the shared directory until the application ends.
    """
    *_, final_dir = run_pipeline(spark, sf_dir, new_intermediate_path(spark)).values()
    return spark.read.parquet(final_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder of documents and labels"
    )
    parser.add_argument(
        "--work", required=True, help="the folder that keeps the stages' results"
    )
    parser.add_argument(
        "--cores", type=int, help="run on so many cores of this machine"
    )
    args = parser.parse_args(argv)
    spark = build_session(args.cores)
    for name, output_dir in run_pipeline(spark, args.data, args.work).items():
        print(name, spark.read.parquet(output_dir).count(), output_dir, sep="\t")


if __name__ == "__main__":
    main()
