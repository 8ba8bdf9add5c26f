"""Build a manifest of uploaded reports. File names encode the period and company code: ``2022 Q3 CODE.pdf``."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    element_at,
    get,
    isnotnull,
    isnull,
    lower,
    octet_length,
    regexp_extract,
    sha2,
    split,
    substring,
    when,
)

from tarnworks.jobs import job
from tarnworks.operators.joins import enrich_left
from tarnworks.sources.files import fetch_files, list_files
from tarnworks.sources.inputs import scan
from tarnworks.sources.key_ranges import RangeListing, list_ranges
from tarnworks.sources.namespace import Namespace
from tarnworks.sources.store import Store

logger = logging.getLogger(__name__)

MANIFEST_COLUMNS = ["pdf_path", "id", "company", "year", "quarter", "error"]


class InvalidReportsError(RuntimeError):
    """Raised in strict mode when a report file is invalid."""


def build_manifest(files: DataFrame, companies: DataFrame) -> DataFrame:
    """Return ``MANIFEST_COLUMNS`` for each ``file_path`` ending in ``.pdf``, followed by the other input columns.

    ``error`` is ``bad_name``, ``unknown_code`` or null. ``id`` is a hash of the path, so it is stable across runs.
    """
    return with_company(parse_file_names(files), companies)


def parse_file_names(files: DataFrame) -> DataFrame:
    """Parse the year, quarter and company code from each PDF file name.

    This is the first step of :func:`build_manifest`. ``year`` is null for an invalid name.
    """
    stem = regexp_extract("file_path", r"([^/]*)\.pdf\z", 1)
    tokens = col("_pieces")
    path_hash = sha2("file_path", 256)
    year, quarter = get(tokens, 0), get(tokens, 1)
    is_valid_name = (
        (F.size(tokens) >= 3)
        & year.rlike(r"\A[0-9]{4}\z")
        & quarter.isin("q1", "q2", "q3", "q4")
    )
    return (
        files.filter(col("file_path").endswith(".pdf"))
        .withColumn("_pieces", split(lower(stem), "[ _]"))
        .withColumns(
            {
                "pdf_path": col("file_path"),
                "id": path_hash,
                "year": when(is_valid_name, year.try_cast("bigint")),
                "quarter": when(
                    is_valid_name, substring(quarter, 2, 1).try_cast("bigint")
                ),
                # Give each invalid name a unique join key to avoid skew in the company join.
                "_code": when(is_valid_name, element_at(tokens, -1)).otherwise(
                    path_hash
                ),
            }
        )
        .drop("file_path", "_pieces")
    )


def with_company(parsed_files: DataFrame, companies: DataFrame) -> DataFrame:
    """Look up each file's company by code and set ``error``. This is the second step of :func:`build_manifest`."""
    error = when(isnull("year"), "bad_name").when(isnull("company"), "unknown_code")
    extra_columns = [
        column
        for column in parsed_files.columns
        if column not in (*MANIFEST_COLUMNS, "_code")
    ]
    return (
        enrich_left(parsed_files, companies, "_code", "code")
        .withColumn("error", error)
        .select(*MANIFEST_COLUMNS, *extra_columns)
    )


def filter_valid_files(manifest: DataFrame) -> DataFrame:
    """Keep the rows with a null ``error`` and drop that column."""
    return manifest.filter(isnull("error")).drop("error")


def get_failed_files(*step_results: DataFrame) -> DataFrame:
    """Return ``pdf_path`` and ``error`` for the files that failed in any of the given pipeline steps."""
    failures = [
        df.filter(isnotnull("error")).select("pdf_path", "error") for df in step_results
    ]
    return reduce(DataFrame.union, failures)


def raise_on_failure(df: DataFrame) -> None:
    first_failure = get_failed_files(df).first()
    if first_failure is not None:
        raise InvalidReportsError(f"{first_failure.pdf_path}: {first_failure.error}")


def read_companies(spark: SparkSession, source: str) -> DataFrame:
    return scan(spark, source, "report_companies", ["code", "company"])


def read_stored_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Build the manifest for the ``report_files`` table without reading file contents."""
    return build_manifest(
        scan(spark, source, "report_files", ["file_path"]),
        read_companies(spark, source),
    )


def list_reports(
    spark: SparkSession, source: str, folder: str, listing: RangeListing | None = None
) -> DataFrame:
    """Build the manifest for an upload folder without opening any files.

    Files are listed recursively, or by key range if ``listing`` is given.
    """
    files = (
        list_files(spark, folder)
        if listing is None
        else list_ranges(spark, folder, listing)[0]
    )
    return build_manifest(files.select("file_path"), read_companies(spark, source))


@job
def build_report_manifest(
    spark: SparkSession,
    source: str,
    folder: str,
    namespace: str | None = None,
    table: str = "report_metadata",
    output: str | None = None,
    strict: bool = False,
    listing: RangeListing | None = None,
) -> DataFrame:
    """Overwrite a catalog table with metadata for the valid reports in ``folder``; return the manifest of all PDFs.

    Invalid file names and unknown company codes are logged. With ``strict``, they raise before the table is modified.
    """
    manifest = list_reports(spark, source, folder, listing)
    if strict:
        raise_on_failure(manifest)
    for error, count in get_failed_files(manifest).groupBy("error").count().collect():
        logger.warning("%s: left out %d files with %s", folder, count, error)
    Namespace(spark, namespace, output).replace_tables(
        {table: filter_valid_files(manifest)}
    )
    return manifest


def verify_files(
    manifest: DataFrame, folder: str, output: str | None = None
) -> DataFrame:
    """Fetch each ``file_path`` and store its status (``ok``, ``empty`` or ``missing``), size and SHA-256 checksum."""
    size = octet_length("content").cast("bigint")
    checks = fetch_files(manifest.select("file_path"), folder).select(
        "file_path",
        when(isnull("content"), "missing")
        .when(size == 0, "empty")
        .otherwise("ok")
        .alias("status"),
        size.alias("size_bytes"),
        sha2("content", 256).alias("sha256"),
    )
    with Store(manifest.sparkSession, output).run() as run:
        stored_checks = run.replace("file_checks", checks)
        failure_counts = stored_checks.agg(
            *(
                count_if(col("status") == status).alias(status)
                for status in ("missing", "empty")
            )
        )
        run.report(**failure_counts.first().asDict())
    return stored_checks
