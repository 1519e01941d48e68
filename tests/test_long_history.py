"""Tests that runs stay incremental and idempotent regardless of history size."""

import re
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from citymetrics.cli import main
from citymetrics.functions.times import utc
from citymetrics.plans.facts import flows
from citymetrics.plans.facts.weather import WEATHER_DAILY
from citymetrics.plans.ingest import landing_loads, sweeps
from citymetrics.plans.ingest.compaction import compact_staging
from citymetrics.plans.ingest.expected_sql import (
    TRAFFIC_LANDING_LOAD,
    WEATHER_LANDING_LOAD,
)
from citymetrics.plans.ingest.landing_loads import (
    TRAFFIC_FILE_LEDGER,
    WEATHER_FILE_LEDGER,
)
from citymetrics.plans.ingest.queries import landing_sweep
from citymetrics.plans.ingest.table_loads import (
    bootstrap_hourly_weather,
    bootstrap_traffic_history,
)
from citymetrics.schemas import OBSERVED_AT
from citymetrics.sources.folders import Folder, ManagedFolder
from citymetrics.sources.keyed import KeyedTable
from citymetrics.sources.staging import STAGED_WEATHER, Staging
from tests.comparing import to_multiset, list_data_files, records, run_sql
from tests.rows import (
    make_landed_file_df,
    observation,
    reading,
    make_request,
    make_request_df,
    road_id,
    make_traffic_response,
    make_traffic_df,
    make_traffic_file_pair,
    vertex,
    make_vertex_df,
    make_weather_response,
    make_weather_df,
    make_weather_csv_record,
)

VALID_WEATHER_CSV = f"header\n{make_weather_csv_record(city_name='Aville')}\n"


def make_hourly_readings(hours: int) -> list[dict]:
    return [
        reading(utc("2025-03-01") + timedelta(hours=hour), hour)
        for hour in range(hours)
    ]


@pytest.fixture
def opened(monkeypatch):
    """Return a function that reports the staging day partitions read since its last call."""
    folders, original_read = [], Staging._read_folders

    def read_spy(staging, table, requested_folders):
        folders.extend(requested_folders)
        return original_read(staging, table, requested_folders)

    def pop_scanned_days() -> set[str]:
        scanned_days = {re.sub(".*day=", "", folder) for folder in folders}
        folders.clear()
        return scanned_days

    monkeypatch.setattr(Staging, "_read_folders", read_spy)
    return pop_scanned_days


def test_weather_jobs_read_only_required_partitions(spark, staging, warehouse, opened):
    # Only this fetch of an eight-day-old observation marks the last day as complete.
    final_fetch = reading("2025-03-01 12:00", extracted="2025-03-09 23:30")
    bootstrap_hourly_weather(
        make_weather_df(spark, *make_hourly_readings(200), final_fetch), staging
    )
    assert len(staging.batches()) == 201
    common_args = (
        f"--staging {staging.folder.path} --warehouse {warehouse} --run-date 2025-03-09"
    )

    main(f"rollup weather-3h {common_args}".split(), spark)
    assert opened() == {"2025-03-09"}
    main(f"rollup weather-daily-gated {common_args}".split(), spark)
    assert opened() == {"2025-03-01", "2025-03-09"}
    assert KeyedTable(spark, warehouse, WEATHER_DAILY).partitions() == ["2025-03-09"]

    flows.run_weather_flow(make_request_df(spark), staging, warehouse)
    opened()
    payload = make_weather_response(dt=str(int(utc("2025-03-05").timestamp())))
    flows.run_weather_flow(
        make_request_df(spark, make_request(1, payload)), staging, warehouse
    )
    assert opened() == {"2025-03-05"}


def test_traffic_flow_reads_only_required_partitions(spark, staging, warehouse, opened):
    history = make_traffic_df(spark, observation(1, "2025-02-01")), make_vertex_df(
        spark, vertex(1)
    )
    bootstrap_traffic_history(*history, staging)
    flows.run_traffic_flow(make_request_df(spark), staging, warehouse)
    opened()
    flows.run_traffic_flow(
        make_request_df(spark, make_request(1, make_traffic_response())),
        staging,
        warehouse,
    )
    assert opened() == {"2025-03-01"}


def test_compaction_preserves_rows_during_concurrent_appends(spark, staging):
    weather_df = make_weather_df(spark, *make_hourly_readings(27)[21:] * 2)
    late_df = make_weather_df(spark, reading())
    bootstrap_hourly_weather(weather_df, staging)
    pending_merge = staging.merge(STAGED_WEATHER, [date(2025, 3, 1)])
    staging.append({STAGED_WEATHER: late_df})
    pending_merge.commit()

    def verify_rows_and_count_loads() -> list[int]:
        assert to_multiset(
            staging.read(STAGED_WEATHER), *weather_df.columns
        ) == to_multiset(weather_df.union(late_df))
        return [len(loads) for loads in staging.pieces(STAGED_WEATHER).values()]

    assert verify_rows_and_count_loads() == [2, 3]
    compact_staging(spark, staging.folder.path, date(2025, 3, 2))
    files = list_data_files(staging.folder.path)
    compact_staging(spark, staging.folder.path, date(2025, 3, 2))
    bootstrap_hourly_weather(weather_df, staging)
    assert (verify_rows_and_count_loads(), list_data_files(staging.folder.path)) == (
        [1, 3],
        files,
    )
    assert len(staging.replaced_folders(STAGED_WEATHER)) == 5


@pytest.fixture
def scattered(spark, staging):
    """Stage two loads each for two days and the null partition, with nulls and duplicates."""
    undated_rows = [
        {**row, OBSERVED_AT: None, "temperature": None}
        for row in make_hourly_readings(2)
    ]
    weather_df = make_weather_df(
        spark, *make_hourly_readings(26)[22:] * 2, *undated_rows
    )
    bootstrap_hourly_weather(weather_df, staging)
    return weather_df


def count_loads_per_partition(staging: Staging) -> list[int]:
    return [len(loads) for loads in staging.pieces(STAGED_WEATHER).values()]


def test_interrupted_compaction_resumes_without_rereading_rows(
    spark, staging, scattered, opened
):
    staging.merge(STAGED_WEATHER, staging.days(STAGED_WEATHER))
    late_df = make_weather_df(spark, reading("2025-03-02 12:00"))
    staging.append({STAGED_WEATHER: late_df})
    opened()

    compact_staging(spark, staging.folder.path, date(2025, 3, 3))
    assert opened() == {"2025-03-02"}
    assert count_loads_per_partition(staging) == [1, 1, 2]
    assert to_multiset(staging.read(STAGED_WEATHER), *late_df.columns) == to_multiset(
        scattered.union(late_df)
    )


def test_compaction_restarts_after_interrupted_metadata_write(
    spark, staging, scattered, monkeypatch
):
    def fail_mid_write(folder, name, text):
        folder.touch(name)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "write_text", fail_mid_write)
        compact_staging(spark, staging.folder.path, date(2025, 3, 3))

    compact_staging(spark, staging.folder.path, date(2025, 3, 3))
    assert count_loads_per_partition(staging) == [1, 1, 2]
    assert to_multiset(staging.read(STAGED_WEATHER), *scattered.columns) == to_multiset(
        scattered
    )


def test_resumed_compaction_respects_cutoff_date(spark, staging, scattered):
    staging.merge(STAGED_WEATHER, staging.days(STAGED_WEATHER))
    for cutoff, expected_counts in (
        (date(2025, 3, 2), [1, 2, 2]),
        (date(2025, 3, 3), [1, 1, 2]),
    ):
        compact_staging(spark, staging.folder.path, cutoff)
        assert count_loads_per_partition(staging) == expected_counts
        assert (
            staging.stopped_merge(STAGED_WEATHER, staging.days(STAGED_WEATHER)) is None
        )
    assert to_multiset(staging.read(STAGED_WEATHER), *scattered.columns) == to_multiset(
        scattered
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_compaction_sizes_output_files_without_shuffle(
    spark, staging, monkeypatch, is_large
):
    weather_df = make_weather_df(spark, *make_hourly_readings(6))
    bootstrap_hourly_weather(weather_df, staging)
    if is_large:
        monkeypatch.setattr("citymetrics.sources.staging._MERGED_FILE_BYTES", 10_000)

    sc = spark.sparkContext
    job_group = staging.folder.path
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    compact_staging(spark, staging.folder.path, date(2025, 3, 2))
    sc.setLocalProperty("spark.jobGroup.id", None)

    tracker = sc.statusTracker()
    assert {
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(job_group)
    } == {1}
    assert (len(staging.read(STAGED_WEATHER).inputFiles()) > 1) == is_large
    assert to_multiset(
        staging.read(STAGED_WEATHER), *weather_df.columns
    ) == to_multiset(weather_df)


def test_rerun_skips_loaded_files_and_does_not_duplicate_ledger_entries(
    spark, staging, tmp_path
):
    landing = tmp_path / "landing"
    landing.mkdir()
    for name, text in {
        "good": VALID_WEATHER_CSV,
        "bad [1]{,} *": "header\n1\n",
        "slow": "",
    }.items():
        (landing / f"{name}.csv").write_text(text)
    for _ in range(2):
        sweeps.sweep_landing("weather", str(landing), staging)
    assert to_multiset(staging.read(WEATHER_FILE_LEDGER), "status") == {
        ("loaded",): 2,
        ("refused",): 1,
    }
    pending_df = landing_loads.read_pending_files(
        str(landing), staging, WEATHER_FILE_LEDGER
    )
    assert sorted(Path(file).name[:3] for file in pending_df.inputFiles()) == [
        "bad",
        "slo",
    ]

    (landing / "slow.csv").write_text(VALID_WEATHER_CSV)
    sweeps.sweep_landing("weather", str(landing), staging)
    assert staging.read(STAGED_WEATHER).count() == 2


def test_files_are_not_reloaded_after_failed_cleanup(spark, staging, monkeypatch):
    landing = sweeps.ManagedLanding(spark)
    duplicate_key_files = make_traffic_file_pair(
        "a", road_id(1), [road_id(1)]
    ) | make_traffic_file_pair("b", road_id(1), [])
    landing.deliver(make_landed_file_df(spark, duplicate_key_files))
    monkeypatch.setattr(ManagedFolder, "remove", Mock())
    for _ in range(2):
        sweeps.sweep_landing("traffic", landing.location, staging)
        landing.remove_loaded("traffic", staging)
    assert sweeps.get_landing_counts("traffic", staging) == (2, 2, 1, 1)
    assert staging.read(TRAFFIC_FILE_LEDGER).count() == 4


@pytest.mark.parametrize("remove_loaded", [True, False])
def test_landing_copy_is_retained_only_when_cleanup_is_disabled(
    spark, staging, remove_loaded
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("*/landing-*"))
    files = make_landed_file_df(spark, {"a.csv": VALID_WEATHER_CSV})
    landing_loads.load_weather_files(files, staging, remove_loaded=remove_loaded)
    assert len(set(checkpoint_dir.glob("*/landing-*")) - existing_dirs) == (
        0 if remove_loaded else 1
    )


def test_file_counts_reconcile_across_three_sweeps(spark, tables):
    runs = {
        (row["feed"], row["run_no"]): row
        for row in records(landing_sweep(spark, tables))
    }
    for feed, sql in (
        ("weather", WEATHER_LANDING_LOAD),
        ("traffic", TRAFFIC_LANDING_LOAD),
    ):
        first, second, third = (runs[feed, run_no] for run_no in (1, 2, 3))
        file_count = run_sql(f"FROM {feed}_landing", tables).num_rows
        assert (
            0
            < first["arrived_files"]
            == file_count - second["arrived_files"]
            < file_count
        )
        assert (
            first["loaded_files"] + second["loaded_files"] + second["held_files"]
            == file_count
        )
        assert second["staged_rows"] == run_sql(sql, tables).num_rows
        assert third == second | {"run_no": 3, "arrived_files": 0, "loaded_files": 0}
