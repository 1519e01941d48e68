"""Loads into a single date partition are distributed across multiple tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, input_file_name, length

from citymetrics.operators import spreading
from citymetrics.plans.ingest import landing_loads
from citymetrics.plans.ingest.landing_loads import (
    TRAFFIC_FILE_LEDGER,
    read_file_statuses,
    load_traffic_files,
)
from citymetrics.sources.staging import (
    STAGED_TRAFFIC,
    STAGED_VERTICES,
    STAGED_WEATHER,
    Staging,
)
from tests.comparing import to_multiset, get_physical_plan
from tests.rows import (
    make_landed_file_df,
    observation,
    reading,
    road_id,
    make_traffic_df,
    make_traffic_file_pair,
    vertex,
    make_vertex_df,
    make_weather_df,
)


def test_single_day_write_uses_multiple_tasks_unless_small(spark, staging, settings):
    vertices_df = make_vertex_df(spark, *map(vertex, range(40))).repartition(8)
    staging.append({STAGED_VERTICES: vertices_df}, "small")
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"})
    staging.append({STAGED_VERTICES: vertices_df}, "large")

    small_df, large_df = (
        staging.read(STAGED_VERTICES, [batch]) for batch in ("small", "large")
    )
    assert len(small_df.inputFiles()) == 1 < len(large_df.inputFiles())
    assert (
        to_multiset(small_df, *vertices_df.columns)
        == to_multiset(large_df, *vertices_df.columns)
        == to_multiset(vertices_df)
    )


def test_single_partition_weather_day_is_repartitioned_by_city(
    spark, staging, settings
):
    cities = [None, "", *(f"City {i}" for i in range(200))]
    readings = [reading(city_name=city) for city in cities] * 2
    weather_df = make_weather_df(spark, *readings, reading(None)).coalesce(1)
    staging.append({STAGED_WEATHER: weather_df.limit(0)}, "empty")
    staging.append({STAGED_WEATHER: weather_df}, "small")
    settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        }
    )
    staging.append({STAGED_WEATHER: weather_df}, "large")

    small_df, large_df = (
        staging.read(STAGED_WEATHER, [batch]) for batch in ("small", "large")
    )
    file_stats_df = large_df.groupBy(input_file_name()).agg(
        count("*"), count_distinct("city_name")
    )
    _, row_counts, city_counts = zip(*file_stats_df.collect())
    assert max(row_counts) < len(readings) / 3
    # Each city stays in one file so rollups can still partially aggregate before the shuffle.
    assert sum(city_counts) == 202
    assert len(small_df.inputFiles()) == 2
    assert (
        to_multiset(small_df, *weather_df.columns)
        == to_multiset(large_df, *weather_df.columns)
        == to_multiset(weather_df)
    )
    assert staging.read(STAGED_WEATHER, ["empty"]).isEmpty()


def test_file_ledger_write_uses_multiple_tasks(spark, staging, many_partitions):
    csv_files = {}
    for i in range(20):
        # Synthetic data: every other file pair has a non-numeric speed.
        csv_files |= make_traffic_file_pair(
            f"p{i}", road_id(i), [], "slow" if i % 2 else "30"
        )
    load_traffic_files(make_landed_file_df(spark, csv_files), staging)

    assert len(staging.read(TRAFFIC_FILE_LEDGER).inputFiles()) > 1
    statuses_df = read_file_statuses(staging, TRAFFIC_FILE_LEDGER)
    assert to_multiset(statuses_df, "reason") == {(None,): 20, ("bad_decimal",): 20}


def test_load_is_partitioned_by_uncompressed_text_size(spark, staging):
    # Synthetic data: 128 MiB of one repeated character, spread across unpaired files.
    files_df = spark.range(1024, numPartitions=1).selectExpr(
        "concat(id, '/Aville_main_traffic_20250301_120000_UTC.csv') AS file_path",
        "concat(id, repeat('x', 128 * 1024)) AS csv_text",
    )
    load_traffic_files(files_df, staging)

    ledger_df = staging.read(TRAFFIC_FILE_LEDGER)
    text_sizes_df = ledger_df.groupBy(input_file_name()).agg(F.sum(length("csv_text")))
    assert max(size for _, size in text_sizes_df.collect()) < 24 << 20
    assert to_multiset(ledger_df.select("reason")) == {("unpaired",): 1024}


def test_load_scans_stored_ids_once(spark, staging):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    history_df = make_traffic_df(spark, *map(observation, range(5)))
    csv_files = make_traffic_file_pair("old", road_id(1), []) | make_traffic_file_pair(
        "new", road_id(9), [road_id(2)]
    )
    archive_df = history_df.mapInArrow(count_scanned_rows, history_df.schema)
    load_traffic_files(
        make_landed_file_df(spark, csv_files), staging, archive=archive_df
    )

    assert rows_scanned.value == 5
    assert to_multiset(staging.read(TRAFFIC_FILE_LEDGER), "reason") == {
        (None,): 2,
        ("already_stored",): 2,
    }


def test_repartitioning_load_preserves_rows(spark, staging, tmp_path, monkeypatch):
    pairs = {
        "stored": (1, []),
        "child": (3, [2, 2, 3]),
        "twin": (3, []),
        "orphan": (4, [9]),
    }
    csv_files = {}
    for name, (road_number, parent_numbers) in pairs.items():
        csv_files |= make_traffic_file_pair(
            name, road_id(road_number), map(road_id, parent_numbers)
        )
    archive_df = make_traffic_df(spark, observation(1), observation(2, "2025-02-01"))
    load_traffic_files(
        make_landed_file_df(spark, csv_files), staging, archive=archive_df
    )

    monkeypatch.setattr(landing_loads, "_TEXT_BYTES_PER_TASK", 200)
    monkeypatch.setattr(spreading, "MOST_BROADCAST_KEYS", 1)
    repartitioned_staging = Staging(spark, str(tmp_path / "divided"))
    load_traffic_files(
        make_landed_file_df(spark, csv_files), repartitioned_staging, archive=archive_df
    )

    for table in (STAGED_TRAFFIC, STAGED_VERTICES, TRAFFIC_FILE_LEDGER):
        expected_df, actual_df = (
            store.read(table).drop("checked_at")
            for store in (staging, repartitioned_staging)
        )
        assert to_multiset(actual_df) == to_multiset(expected_df)
    reasons = [None, "already_stored", "repeated", "unknown_parent"]
    assert to_multiset(repartitioned_staging.read(TRAFFIC_FILE_LEDGER), "reason") == {
        (reason,): 2 for reason in reasons
    }


@pytest.mark.parametrize("how", ["left", "left_semi"])
def test_large_lookup_join_avoids_broadcast_and_sort(spark, monkeypatch, how):
    monkeypatch.setattr(spreading, "MOST_BROADCAST_KEYS", 2)
    left_df = spark.range(30).selectExpr("nullif(id % 10, 0) AS key", "id")
    lookup_df = spark.range(12).selectExpr("nullif(id % 6, 0) AS key", "id AS value")
    joined_df = spreading.lookup_join(left_df, lookup_df, ["key"], how)

    assert to_multiset(joined_df) == to_multiset(left_df.join(lookup_df, "key", how))
    assert "Sort" not in get_physical_plan(
        joined_df
    ) and "Broadcast" not in get_physical_plan(joined_df)
