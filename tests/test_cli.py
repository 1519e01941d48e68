import pytest

from citymetrics.cli import main
from citymetrics.functions.times import utc
from citymetrics.plans.facts.weather import WEATHER_DAILY
from citymetrics.sources.keyed import KeyedTable
from tests.comparing import to_multiset, to_tuples


def test_weather_pipeline_end_to_end(spark, tables, tmp_path, warehouse):
    staging_arg = f"--staging {tmp_path}/staging"
    run_args = "--run-date 2025-11-03 --run-time 2025-11-05"
    for command in (
        f"ingest weather --requests {tables}/weather_payloads.parquet {staging_arg}",
        f"load weather --landing {tables}/weather_landing.parquet {staging_arg}",
        f"rollup weather-daily {staging_arg} --warehouse {warehouse} {run_args}",
        f"report wind_rose --tables {tmp_path}/staging --output {tmp_path}/report",
        f"export weather {staging_arg} --output {tmp_path}/export",
    ):
        main(command.split(), spark)

    facts = KeyedTable(spark, warehouse, WEATHER_DAILY).read()
    assert set(to_multiset(facts, "record_date", "load_timestamp")) == {
        (utc("2025-11-03").date(), utc("2025-11-05"))
    }
    assert spark.read.parquet(f"{tmp_path}/report").count() > 0
    assert list((tmp_path / "export").rglob("*.csv"))


def test_missing_location_argument_is_a_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["rollup", "weather-3h", "--staging", "somewhere"])
    assert "--warehouse" in capsys.readouterr().err
