"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, secret redaction, tokenization.

Each stage takes the Spark session, the previous stage's output, and the source location of the other tables. Every
stage except the last preserves its input schema, including any extra columns. Null ids and texts of any length are
supported, and empty input produces empty output.

    python corpus_pipeline.py SOURCE OUTPUT [--stages FOLDER]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, when

from tarnworks.concurrency import spread
from tarnworks.functions.numbers import row_hash
from tarnworks.llm import bpe, decontamination, jobs, languages, secret_scans, simhash
from tarnworks.llm.starter_findings import generate_synthetic_findings
from tarnworks.session import build_session
from tarnworks.sources.inputs import scan
from tarnworks.sources.store import Store
from tarnworks.workspace import scratch_scope, scratch_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written in one of the languages that appear in the ``lang`` column.

    Documents with no letters, including null and empty texts, are dropped. A row's own ``lang`` label may be null
    or incorrect. Duplicate rows are preserved.
    """
    return languages.filter_known_languages(
        spread(docs), languages.fit_language_filters(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash fingerprint, keeping the smallest id in each near-duplicate cluster.

    Exact duplicate rows are reduced to one copy. Null texts and texts with no words form a single cluster.
    """
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a ``benchmark`` item, or contain a shorter item in full.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(docs, scan(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in ``text`` and update ``n_chars`` where the text changed. No rows are dropped.

    Null and empty texts are left unchanged. The nullable ``source`` column is used as the file path. Each document
    is processed independently.
    """
    redacted = secret_scans.fit_secret_scanner(
        generate_synthetic_findings(spark)
    ).redact(docs["text"], docs["source"])
    temp_col = "_" * (max(map(len, docs.columns)) + 1)
    redacted_df = docs.withColumn(temp_col, redacted)
    n_chars = when(
        redacted_df[temp_col] != redacted_df["text"], length(temp_col)
    ).otherwise(redacted_df["n_chars"])
    return redacted_df.withColumns(
        {"n_chars": n_chars, "text": redacted_df[temp_col]}
    ).drop(temp_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's id, token ids packed as 32-bit integers, token count, and encode and decode digests.

    Null and empty texts produce no tokens. Duplicate rows are preserved.
    """
    return jobs.tokenized(docs, bpe.Tokenizer.read(spark, jobs.TOKENIZER))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = scan(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, store: Store) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage's output in ``store`` and skip stages that already completed.

    A checkpoint is reused only if the ``documents`` and ``benchmark`` checksums match, which costs one extra scan.
    The store's run log records the number of documents each stage kept.
    """
    docs = scan(spark, sf_dir, "documents")
    input_fingerprint = (
        f"{_checksum(docs)}:{_checksum(scan(spark, sf_dir, 'benchmark'))}"
    )
    for name, stage in STAGES:
        job_id = f"{name}:{input_fingerprint}"
        if not store.find(job_id=job_id):
            with store.run(job_id) as stage_run, scratch_scope(spark):
                stage_run.replace(name, stage(spark, docs, sf_dir))
                stage_run.report(documents_kept=stage_run.rows_written(name))
        docs = store.read(name, store.resolve(job_id=job_id).version)
    return docs


def _checksum(rows: DataFrame) -> int:
    """Return the sum of all row hashes, which is independent of row order and file layout."""
    renamed_df = rows.toDF(*(f"column_{index}" for index in range(len(rows.columns))))
    return int(
        renamed_df.agg(
            F.sum(row_hash(renamed_df.columns).cast("decimal(20, 0)"))
        ).first()[0]
        or 0
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder, or catalog:NAMESPACE, with documents and benchmark"
    )
    parser.add_argument("output", help="the new Parquet folder for the token ids")
    parser.add_argument(
        "--stages",
        help="a folder that keeps each stage's result, so that a broken run can go on",
    )
    args = parser.parse_args()
    spark = build_session("corpus_pipeline")
    source = args.source
    with scratch_scope(spark):
        tokens_df = (
            run_with_checkpoints(spark, source, Store(spark, args.stages))
            if args.stages
            else run(spark, source)
        )
        tokens_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
