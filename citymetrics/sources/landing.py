"""Read and parse CSV files from the landing zone, one row per file.

Pollers write one small file per fetch, and each file loads in full or not at all. Spark's CSV
reader cannot report which record of which file is invalid, or why, so files are read as text and
parsed with array expressions. Each file stays in a single row, so validation needs no shuffle.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import collect_set, expr
from pyspark.sql.streaming import DataStreamReader

from citymetrics.functions.fitting import (
    is_cast_failure,
    cast_failure_reason,
    cast_to_domain,
)
from citymetrics.schemas import LANDED_FILE_SCHEMA, RecordLayout
from citymetrics.session import temporary_settings
from citymetrics.sources.folders import Folder, jvm_paths_to_strings
from citymetrics.sources.scratch import create_empty_df

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# An unterminated quoted field extends to the end of the file.
_QUOTED_PATTERN = r'"[^"]*+"?+'
_RECORD_PATTERN = rf'(?!\z)((?:[^"\r\n]++|\r(?!\n)|{_QUOTED_PATTERN})*+)(?:\r?\n)?'
_FIELD_AFTER_COMMA_PATTERN = rf',((?:[^",]++|{_QUOTED_PATTERN})*+)'
_QUOTED_CONTENT_PATTERN = r'"((?:[^"]++|"")*+)"?'


def _is_bundled(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def _normalize_path(uri_col: str) -> Column:
    """Normalize and URL-decode Spark's file URIs, preserving literal plus signs."""
    return expr(f"url_decode(replace(replace({uri_col}, ':///', ':/'), '+', '%2B'))")


def _files(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str], bundled: bool
) -> DataFrame:
    reader = reader.option("recursiveFileLookup", True)
    if bundled:
        return reader.load(paths, "parquet", LANDED_FILE_SCHEMA)
    text_df = reader.load(paths, "text", wholetext=True, pathGlobFilter="*.csv")
    return text_df.select(_normalize_path("_metadata.file_path"), "value").toDF(
        "file_path", "csv_text"
    )


def _open(spark: SparkSession, paths: Sequence[str], bundled: bool) -> DataFrame:
    if not paths:
        return create_empty_df(spark, LANDED_FILE_SCHEMA)
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    # Limit file listing parallelism; by default, Spark would launch one task per path.
    parallelism = str(spark.sparkContext.defaultParallelism)
    with temporary_settings(spark, {_LISTING_PARALLELISM_KEY: parallelism}):
        return _files(spark.read, escaped_paths, bundled)


def read_landing(
    spark: SparkSession, location: str, processed: DataFrame | None = None
) -> DataFrame:
    """Read landed files as ``file_path`` and ``csv_text``, excluding the paths in ``processed``.

    The location is a directory tree of ``.csv`` files or, if its name ends in ``.parquet``, a table
    that bundles many files and is much cheaper to list. Paths are filtered before any content is
    read, so processed files and fully processed bundles are skipped. Empty files are included.
    """
    if not Folder(spark, location).exists():
        raise FileNotFoundError(f"There is no landing location at {location}")
    if processed is not None:
        # Force a sort-merge join: paths compress so well that Spark would broadcast a large list.
        processed = processed.select("file_path").hint("merge")
    files = _files(spark.read, location, _is_bundled(location))
    if _is_bundled(location):
        return (
            files
            if processed is None
            else _filter_pending_bundled_files(files, processed)
        )

    # Spark lists zero-byte files but returns no rows for them, so start from the listing.
    file_uris = pa.array(
        jvm_paths_to_strings(spark._jvm, files._jdf.inputFiles()), pa.string()
    )
    pending = spark.createDataFrame(pa.table({"uri": file_uris}))
    pending = pending.select(_normalize_path("uri").alias("file_path"))
    if processed is not None:
        paths = pending.join(processed, "file_path", "left_anti").toArrow()
        pending = spark.createDataFrame(paths)
        files = _open(spark, paths[0].to_pylist(), False)
    return pending.join(files, "file_path", "left").fillna("", "csv_text")


def _filter_pending_bundled_files(files: DataFrame, processed: DataFrame) -> DataFrame:
    file_index = files.select(
        "file_path", _normalize_path("_metadata.file_path").alias("bundle")
    )
    bundles = (
        file_index.join(processed, "file_path", "left_anti")
        .agg(collect_set("bundle"))
        .first()[0]
    )
    pending = _open(files.sparkSession, bundles, True).join(
        processed, "file_path", "left_anti"
    )
    return pending.dropDuplicates(["file_path"])


def stream_landing(spark: SparkSession, location: str) -> DataFrame:
    """Stream files as they arrive. An empty CSV file triggers a micro-batch but yields no row."""
    return _files(spark.readStream, location, _is_bundled(location))


def data_records() -> Column:
    """Split ``csv_text`` into arrays of unquoted, untrimmed fields, skipping the header record."""
    records = f"filter(regexp_extract_all(csv_text, r'{_RECORD_PATTERN}'), (record, index) -> index > 0)"
    quoted_fields = (
        f"regexp_extract_all(',' || record, r'{_FIELD_AFTER_COMMA_PATTERN}')"
    )
    unquoted_field = f"""replace(regexp_replace(field, r'{_QUOTED_CONTENT_PATTERN}', '$1'), '""', '"')"""
    return expr(f"""transform({records}, record -> CASE
        WHEN contains(record, '"') THEN transform({quoted_fields}, field -> {unquoted_field})
        ELSE split(record, ',') END)""")


def _parse_typed_rows(layout: RecordLayout) -> Column:
    struct_fields = ", ".join(
        f"'{name}', {cast_to_domain(f'fields[{position}]', domain)}"
        for position, (name, domain) in enumerate(layout.domains.items())
    )
    return expr(
        f"""transform(records, fields ->
        CASE WHEN size(fields) = {len(layout.columns)} THEN named_struct({struct_fields}) END)"""
    )


def _validation_errors(layout: RecordLayout) -> Column:
    def build_error(column: str, text_expr: str, reason: str) -> str:
        return f"""named_struct(
            'record_no', i + 1, 'column_name', '{column}',
            'bad_text', {text_expr}, 'reason', '{reason}')"""

    cast_errors = ", ".join(
        f"""CASE WHEN {is_cast_failure(f"records[i][{position}]", f"typed_row.{name}")}
            THEN {build_error(name, f"records[i][{position}]", cast_failure_reason(domain))} END"""
        for position, (name, domain) in enumerate(layout.domains.items())
    )
    return expr(f"""flatten(transform(typed_rows, (typed_row, i) -> if(
        typed_row IS NULL,
        array({build_error("*", "string(null)", "field_count")}),
        filter(array({cast_errors}), fault -> fault IS NOT NULL))))""")


def parse_files(files: DataFrame, layout: RecordLayout) -> DataFrame:
    """Parse each file, mapping fields to ``layout`` by position, and add two array columns.

    ``typed_rows`` has one struct per data record. ``faults`` has the ``record_no``,
    ``column_name``, ``bad_text`` and ``reason`` of every value that fails to cast, and one entry
    for every record with the wrong number of fields.
    """
    return (
        files.withColumn("records", data_records())
        .withColumn("typed_rows", _parse_typed_rows(layout))
        .withColumn("faults", _validation_errors(layout))
        .drop("records")
    )
