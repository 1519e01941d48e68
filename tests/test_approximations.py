"""Tests that sketches and samples stay within their documented error bounds."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import asc_nulls_last

from citymetrics.functions.times import utc
from citymetrics.plans.reports import dashboards, queries
from citymetrics.schemas import EXTRACTED_AT
from citymetrics.sources.tables import read_traffic, read_weather
from tests.comparing import to_multiset, records, to_tuples


@pytest.fixture(params=["odd rows", "larger"])
def data_dir(request, tables, data_root) -> str:
    return tables if request.param == "odd rows" else f"{data_root}/sf0.1"


def test_stratified_sample_is_uniform_weighted_and_deterministic(spark, data_dir):
    observations = read_traffic(spark, data_dir)
    ordered_ids_by_city = defaultdict(list)
    for city, observation_id in to_tuples(
        observations.orderBy(asc_nulls_last(EXTRACTED_AT), "id").select("city", "id")
    ):
        ordered_ids_by_city[city].append(observation_id)

    sample_df = queries.dashboard_stratified_sample(spark, data_dir)
    sampled_ids = defaultdict(set)
    for row in records(sample_df):
        stratum_size = len(ordered_ids_by_city[row["city"]])
        assert (row["city_rows"], row["sample_weight"]) == (
            stratum_size,
            stratum_size / min(stratum_size, 100),
        )
        sampled_ids[row["city"]].add(row["id"])
    for city, ids in ordered_ids_by_city.items():
        assert len(sampled_ids[city]) == min(len(ids), 100)
        assert (
            len(ids) <= 100
            or 20 <= len(sampled_ids[city].intersection(ids[: len(ids) // 2])) <= 80
        )
    assert to_multiset(
        dashboards.sample_per_city(observations.repartition(5))
    ) == to_multiset(sample_df)
    assert to_multiset(dashboards.sample_per_city(observations, seed=1)) != to_multiset(
        sample_df
    )
