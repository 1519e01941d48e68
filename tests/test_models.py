"""Test model accuracy on held-out days and check forecasts for data leakage."""

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from citymetrics.functions.times import EPOCH, THREE_HOURS, utc
from citymetrics.plans.models import queries, traffic, weather
from citymetrics.schemas import EXTRACTED_AT, OBSERVED_AT
from citymetrics.sources.tables import read_roads, read_traffic, read_weather
from tests.comparing import to_tuples
from tests.rows import reading, make_weather_df


@pytest.fixture
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


def numbers(rows: DataFrame, *columns: str) -> np.ndarray:
    values = np.array(to_tuples(rows.select(*columns)), dtype=float).T
    assert np.isfinite(values).all()
    return values


def error_ratio(
    rows: DataFrame, actual_col: str, predicted_col: str, baseline_col: str
) -> float:
    actual, predicted, baseline = numbers(rows, actual_col, predicted_col, baseline_col)
    assert len(actual) >= 500
    return np.abs(predicted - actual).mean() / np.abs(baseline - actual).mean()


def overwrite_values_since(
    rows: DataFrame, time_col: str, since: str, **values
) -> DataFrame:
    is_future = col(time_col) >= utc(since)
    return rows.withColumns(
        {
            name: when(is_future, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def test_temperature_forecast_beats_persistence_baseline(spark, data_dir):
    forecast_df = queries.temperature_forecast(spark, data_dir)
    assert (
        error_ratio(forecast_df, "actual_temp", "predicted_temp", "previous_temp")
        <= 0.7
    )


def test_speed_forecast_beats_free_flow_baseline(spark, data_dir):
    forecast_df = queries.speed_forecast(spark, data_dir)
    assert (
        error_ratio(forecast_df, "currentspeed", "predicted_speed", "freeflowspeed")
        <= 0.65
    )


def test_gust_imputation_beats_wind_speed_baseline(spark, data_dir):
    imputed_df = queries.wind_gust_imputation(spark, data_dir)
    holdout_df = imputed_df.filter(
        isnotnull("wind_gust") & (col(OBSERVED_AT) >= queries.TRAIN_BEFORE)
    )
    assert error_ratio(holdout_df, "wind_gust", "estimated_gust", "wind_speed") <= 0.5
    assert imputed_df.filter(
        "NOT filled_gust <=> coalesce(wind_gust, estimated_gust) OR estimated_gust < 0"
    ).isEmpty()


def test_closure_risk_meets_auc_threshold(spark, data_dir):
    closed, risk = numbers(
        queries.road_closure_risk(spark, data_dir), "roadclosure", "closure_risk"
    )
    assert closed.sum() >= 30 and 0 <= risk.min() and risk.max() <= 1
    assert (np.sign(risk[closed == 1, None] - risk[closed == 0]).mean() + 1) / 2 >= 0.75


def test_climate_clusters_are_compact_and_converged(spark, data_dir):
    cities_df = queries.city_climate_clusters(spark, data_dir)
    *features, labels = numbers(
        cities_df, "avg_temp", "avg_humidity", "avg_wind_speed", "climate"
    )
    points = np.transpose(
        [(values - values.mean()) / values.std() for values in features]
    )
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        sq_distances[np.arange(len(points)), labels.astype(int)].sum()
        <= 0.55 * (points**2).sum()
    )


def test_climate_clustering_handles_single_city(spark):
    weather_df = make_weather_df(
        spark,
        reading(temperature=1, humidity=2, wind_speed=3),
        reading(city_name="Unmeasured"),
    )
    assert to_tuples(weather.cluster_cities_by_climate(weather_df)) == [
        ("XA", "Aville", 1, 2, 3, 0)
    ]


def test_temperature_forecasts_cover_every_step_without_leakage(spark, tables):
    weather_df = read_weather(spark, tables)
    since = "2025-11-01 12:00"
    overrides = {"temperature": col("temperature") + 50, "temp_max": 99, "lon": 0}
    original_df, perturbed_df = (
        weather.forecast_temperatures(df, queries.TRAIN_BEFORE)
        for df in (
            weather_df,
            overwrite_values_since(weather_df, OBSERVED_AT, since, **overrides),
        )
    )
    readings = to_tuples(
        weather_df.select("country", "city_name", OBSERVED_AT, "temperature").dropna()
    )
    buckets = {
        (*city, time - (time - EPOCH) % THREE_HOURS) for *city, time, _ in readings
    }
    steps = [
        (*city, start)
        for *city, start in buckets
        if (*city, start - THREE_HOURS) in buckets
    ]
    holdout_steps = [step for step in steps if step[-1] >= queries.TRAIN_BEFORE]
    assert sorted(
        to_tuples(original_df, "country", "city_name", "record_date")
    ) == sorted(holdout_steps)
    expected, actual = (
        numbers(df.filter(col("record_date") <= utc(since)), "predicted_temp")
        for df in (original_df, perturbed_df)
    )
    np.testing.assert_allclose(np.sort(actual), np.sort(expected))


@pytest.mark.parametrize(
    ("model", "output", "is_example"),
    [
        (
            traffic.forecast_speeds,
            "predicted_speed",
            "currentspeed IS NOT NULL AND freeflowspeed > 0 AND roadclosure IS NOT TRUE",
        ),
        (traffic.closure_risks, "closure_risk", "roadclosure IS NOT NULL"),
    ],
)
def test_traffic_forecasts_cover_every_poll_and_ignore_last_half_hour(
    spark, tables, model, output, is_example
):
    (observations_df, vertices_df), weather_df = read_roads(
        spark, tables
    ), read_weather(spark, tables)
    train_before = utc("2025-10-26")
    since = "2025-10-26 23:30:00.000001"
    predictions = dict(
        to_tuples(
            model(observations_df, vertices_df, weather_df, train_before), "id", output
        )
    )
    holdout_df = (
        read_traffic(spark, tables)
        .filter(is_example)
        .filter(col(EXTRACTED_AT) >= train_before)
    )
    assert sorted(predictions) == sorted(
        obs_id for (obs_id,) in to_tuples(holdout_df, "id")
    )
    assert all(0 <= value < np.inf for value in predictions.values())

    overrides = (
        {"currentspeed": col("currentspeed") / 9}
        if output == "predicted_speed"
        else {"roadclosure": ~col("roadclosure")}
    )
    perturbed_df = model(
        overwrite_values_since(observations_df, EXTRACTED_AT, since, **overrides),
        vertices_df,
        overwrite_values_since(weather_df, EXTRACTED_AT, since, weather_main="Storm"),
        train_before,
    )
    unaffected_df = holdout_df.filter(col(EXTRACTED_AT) < utc("2025-10-27 00:30")).join(
        perturbed_df.select("id", output), "id"
    )
    for obs_id, value in to_tuples(unaffected_df, "id", output):
        assert value == pytest.approx(predictions[obs_id], rel=1e-6)
