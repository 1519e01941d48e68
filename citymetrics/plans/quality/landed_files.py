"""Pre-load checks on landed files for domain, primary key and foreign key violations."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, inline_outer, lit, lower, posexplode, size

from citymetrics.functions.labels import traffic_file_kind
from citymetrics.operators.integrity import (
    foreign_key_violations,
    primary_key_violations,
)
from citymetrics.operators.spreading import attach, repartition_if_small
from citymetrics.schemas import TRAFFIC, VERTICES, WEATHER, RecordLayout
from citymetrics.sources.landing import data_records, parse_files


def _filter_by_file_kind(traffic_files: DataFrame, layout: RecordLayout) -> DataFrame:
    return repartition_if_small(
        traffic_files.filter(traffic_file_kind("file_path") == layout.file_kind)
    )


def _normalized_id_sql(layout: RecordLayout, column: str) -> str:
    """Build SQL that normalizes an id for key comparison: lowercase, null if empty, unvalidated."""
    return f"nullif(lower(get(fields, {layout.columns.index(column)})), '') AS {column}"


def _extract_landed_ids(traffic_files: DataFrame) -> DataFrame:
    records = _filter_by_file_kind(traffic_files, TRAFFIC).select(
        "file_path", posexplode(data_records()).alias("position", "fields")
    )
    return records.selectExpr(
        "file_path", "position + 1 AS record_no", _normalized_id_sql(TRAFFIC, "id")
    )


def _select_stored_ids(observations: DataFrame) -> DataFrame:
    return observations.select(lower("id").alias("id"))


def find_domain_violations(
    weather_files: DataFrame, traffic_files: DataFrame
) -> DataFrame:
    """Return values outside their column's domain and records with the wrong field count."""
    sources = [
        ("weather", repartition_if_small(weather_files), WEATHER),
        ("traffic", _filter_by_file_kind(traffic_files, TRAFFIC), TRAFFIC),
        ("traffic", _filter_by_file_kind(traffic_files, VERTICES), VERTICES),
    ]
    # A plain ``inline`` would make Spark add a filter that parses every file a second time.
    violations = [
        parse_files(files, layout).select(
            lit(feed).alias("feed"), "file_path", inline_outer("faults")
        )
        for feed, files, layout in sources
    ]
    return reduce(DataFrame.union, violations).filter("reason IS NOT NULL")


def find_primary_key_violations(
    traffic_files: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return landed observations whose id is null, already stored, or duplicated in landing."""
    landed_ids = _extract_landed_ids(traffic_files)
    violations = primary_key_violations(
        landed_ids, ["id"], _select_stored_ids(observations)
    )
    return attach(landed_ids, violations, ["id"]).selectExpr(
        "file_path",
        "record_no",
        "id",
        "violation",
        "if(id IS NULL, NULL, copies) AS landed_copies",
    )


def find_orphan_vertices(
    traffic_files: DataFrame, observations: DataFrame
) -> DataFrame:
    """Count vertices with no landed or stored parent observation, per coord file and parent id."""
    vertices = (
        _filter_by_file_kind(traffic_files, VERTICES)
        .select("file_path", explode(data_records()).alias("fields"))
        .filter(size("fields") == len(VERTICES.columns))
        .selectExpr("file_path", _normalized_id_sql(VERTICES, "traffic_data_id"))
    )
    parent_ids = _select_stored_ids(observations).union(
        _extract_landed_ids(traffic_files).select("id").distinct()
    )
    orphans = foreign_key_violations(
        vertices, "traffic_data_id", parent_ids, by=["file_path"]
    )
    return orphans.withColumnRenamed("orphans", "vertices")
