"""Check the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from citymetrics.operators.days import filter_by_date
from citymetrics.operators.spreading import attach
from citymetrics.plans.facts.weather import build_three_hour_facts
from citymetrics.plans.ingest import sweeps
from citymetrics.plans.ingest.landing_loads import (
    WEATHER_FILE_LEDGER,
    read_pending_files,
)
from citymetrics.plans.quality.queries import landing_domain_violations
from citymetrics.plans.reports.queries import (
    dashboard_series_downsample,
    dashboard_stratified_sample,
)
from citymetrics.schemas import OBSERVED_AT
from citymetrics.sources.answers import flatten_weather
from citymetrics.sources.staging import STAGED_WEATHER, Load
from citymetrics.sources.tables import read_requests, read_weather
from tests.comparing import get_physical_plan
from tests.rows import make_landed_file_df, reading, make_weather_df


def nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_three_hour_rollup_uses_one_pruned_scan_and_one_shuffle(spark, tables):
    plan = get_physical_plan(
        build_three_hour_facts(
            filter_by_date(read_weather(spark, tables), OBSERVED_AT, date(2025, 10, 26))
        )
    )
    assert (nodes(plan, "Scan parquet"), nodes(plan, "Exchange")) == (1, 1)
    assert f"GreaterThanOrEqual({OBSERVED_AT}" in plan
    assert "feels_like" not in plan


def test_run_date_filter_prunes_staging_partitions(spark, staging):
    staging.append({STAGED_WEATHER: make_weather_df(spark, reading())})
    plan = get_physical_plan(
        filter_by_date(staging.read(STAGED_WEATHER), OBSERVED_AT, date(2025, 3, 1))
    )
    assert re.search(r"PartitionFilters: .*day#\d+ >= 2025-03-01", plan)


def test_filtering_on_validation_result_does_not_parse_twice(spark, tables):
    rejected_df = flatten_weather(read_requests(spark, tables, "weather")).filter(
        "reason IS NOT NULL"
    )
    assert get_physical_plan(rejected_df).count("parseJson") == 1
    assert (
        get_physical_plan(landing_domain_violations(spark, tables)).count(
            "regexp_extract_all(csv_text"
        )
        == 3
    )


def test_rank_limit_is_applied_before_shuffle(spark, tables):
    assert re.search(
        r"row_number\(\), 100, Partial",
        get_physical_plan(dashboard_stratified_sample(spark, tables)),
    )


def test_downsampling_does_not_sort(spark, tables):
    assert "Sort" not in get_physical_plan(dashboard_series_downsample(spark, tables))


def test_join_to_own_aggregate_splits_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, NULL, id % 997) AS key", "md5(string(id)) AS text"
    )
    result_df = attach(skewed_df, skewed_df.groupBy("key").count(), ["key"]).agg(
        F.max("count"), count("text"), F.max("text")
    )
    assert result_df.collect()[0][:2] == (30_000, 90_000)
    assert "skew=true" in get_physical_plan(result_df)


def test_landing_sweep_does_not_broadcast_file_ledger(spark, staging, monkeypatch):
    landing = sweeps.ManagedLanding(spark)
    # Synthetic input: one valid file and one that is rejected.
    landing.deliver(
        make_landed_file_df(spark, {"good.csv": "header\n", "bad.csv": "header\n1\n"})
    )
    sweeps.sweep_landing("weather", landing.location, staging)

    captured_dfs = [read_pending_files(landing.location, staging, WEATHER_FILE_LEDGER)]
    monkeypatch.setattr(Load, "write", lambda load, table, df: captured_dfs.append(df))
    sweeps.sweep_landing("weather", landing.location, staging)
    assert [
        nodes(get_physical_plan(df), "BroadcastExchange") for df in captured_dfs
    ] == [0, 0, 0]
