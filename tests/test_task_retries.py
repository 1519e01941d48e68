"""Retrying tasks that fail mid-execution does not change the results."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from citymetrics.operators.components import connected_components
from citymetrics.plans.facts.weather import build_three_hour_facts
from citymetrics.plans.facts.weather_jobs import run_three_hourly
from citymetrics.plans.ingest.hourly import TRAFFIC_FEED, ingest
from citymetrics.plans.reports.dashboards import build_temperature_series
from citymetrics.sources.staging import STAGED_TRAFFIC, STAGED_VERTICES
from citymetrics.sources.tables import read_requests, read_weather
from tests.comparing import to_multiset


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.fixture
def weather(spark, tables) -> DataFrame:
    return read_weather(spark, tables)


def test_ingest_stores_same_rows_and_ids_on_retry(spark, tables, staging):
    requests_df = read_requests(spark, tables, "traffic")
    baseline_batch = ingest(TRAFFIC_FEED, requests_df, staging)
    retried_batch = ingest(TRAFFIC_FEED, fail_first_attempt(requests_df), staging)
    for table in (STAGED_TRAFFIC, STAGED_VERTICES):
        assert to_multiset(staging.read(table, [retried_batch])) == to_multiset(
            staging.read(table, [baseline_batch])
        )


def test_rollup_upserts_same_facts_on_retry(weather, warehouse):
    run_three_hourly(weather.filter("temperature > 5"), warehouse)
    facts_df = run_three_hourly(fail_first_attempt(weather), warehouse)
    assert to_multiset(facts_df.drop("load_timestamp")) == to_multiset(
        build_three_hour_facts(weather)
    )


def test_temperature_series_is_unchanged_on_retry(weather, many_partitions):
    assert to_multiset(
        build_temperature_series(fail_first_attempt(weather))
    ) == to_multiset(build_temperature_series(weather))


def test_chain_forms_one_connected_component_on_retry(spark):
    edges_df = spark.range(500).selectExpr("string(id) AS a", "string(id + 1) AS b")
    assert to_multiset(
        connected_components(fail_first_attempt(edges_df)), "component"
    ) == {("0",): 501}
