import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JError
from pyspark.sql.functions import raise_error

from citymetrics.operators.integrity import IntegrityError
from citymetrics.plans.reports.queries import (
    traffic_dashboard_series,
    weather_dashboard_series,
)
from citymetrics.sources.folders import ManagedFolder
from citymetrics.sources.keyed import (
    KeyedTable,
    TableDefinition,
    partition_by_date_column,
)
from citymetrics.sources.scratch import (
    IterationCheckpoint,
    materialize,
    new_scratch_path,
    working_copy,
)
from citymetrics.sources.staging import STAGED_WEATHER, StagedTable
from citymetrics.sources.tables import read_table
from tests.comparing import to_multiset, list_data_files, to_tuples
from tests.rows import make_df, reading, make_weather_df

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
SCORES = TableDefinition(
    "scores",
    "name string, date date, score int",
    ["name", "date"],
    partition_by_date_column("date"),
)
LEFT, RIGHT = (
    StagedTable(name, "number int, time timestamp", "time")
    for name in ("left", "right")
)


@pytest.fixture
def scores(spark, warehouse) -> KeyedTable:
    table = KeyedTable(spark, warehouse, SCORES)
    assert table.read().isEmpty()
    table.upsert(
        make_df(
            spark,
            SCORES.schema,
            [("a", MONDAY, 1), ("b", MONDAY, 1), ("z", TUESDAY, 1)],
        )
    )
    return table


def test_upsert_updates_inserts_and_preserves_other_rows(spark, scores):
    untouched_files = list_data_files(scores.folder / f"day={TUESDAY}")
    for _ in range(2):
        written_partitions = scores.upsert(
            make_df(spark, SCORES.schema, [("b", MONDAY, None), ("c", MONDAY, 2)])
        )
        assert written_partitions == [str(MONDAY)]
        assert sorted(to_tuples(scores.read(), "name", "score")) == [
            ("a", 1),
            ("b", None),
            ("c", 2),
            ("z", 1),
        ]
    assert list_data_files(scores.folder / f"day={TUESDAY}") == untouched_files


@pytest.mark.parametrize(
    "updates",
    [[("c", MONDAY, 1), ("c", MONDAY, 2)], [(None, MONDAY, 1)], [("c", None, 1)]],
)
def test_upsert_rejects_duplicate_or_null_keys_without_writing(spark, scores, updates):
    files_before = list_data_files(scores.folder.path)
    with pytest.raises(IntegrityError):
        scores.upsert(make_df(spark, SCORES.schema, updates))
    assert list_data_files(scores.folder.path) == files_before


def test_failed_or_empty_write_leaves_keyed_table_unchanged(spark, scores):
    rows_before = to_multiset(scores.read())
    with pytest.raises(Exception, match="lost task"):
        scores.replace_partitions(
            scores.read().withColumn("score", raise_error("lost task").cast("int"))
        )
    assert scores.upsert(make_df(spark, SCORES.schema, [])) == []
    assert to_multiset(scores.read()) == rows_before


def test_upsert_interrupted_during_partition_swap_loses_no_rows(
    spark, scores, warehouse, monkeypatch
):
    def delete_partition_and_exit(df):
        shutil.rmtree(scores.folder / f"day={MONDAY}")
        raise SystemExit

    monkeypatch.setattr(scores, "_overwrite", delete_partition_and_exit)
    with pytest.raises(SystemExit):
        scores.upsert(make_df(spark, SCORES.schema, [("b", MONDAY, 2)]))

    reopened = KeyedTable(spark, warehouse, SCORES)
    assert reopened.partitions() == [str(MONDAY), str(TUESDAY)]
    assert sorted(to_tuples(reopened.read(), "name", "score")) == [
        ("a", 1),
        ("b", 2),
        ("z", 1),
    ]
    assert to_tuples(reopened.read([str(TUESDAY)]), "name") == [("z",)]
    assert reopened.read([]).isEmpty()

    reopened.upsert(make_df(spark, SCORES.schema, [("c", MONDAY, 3)]))
    for df in (reopened.read(), spark.read.parquet(reopened.folder.path)):
        assert sorted(to_tuples(df, "name", "score")) == [
            ("a", 1),
            ("b", 2),
            ("c", 3),
            ("z", 1),
        ]


def test_upsert_cleans_up_swap_files(spark, scores, warehouse):
    with pytest.raises(IntegrityError):
        scores.upsert(make_df(spark, SCORES.schema, [(None, MONDAY, 1)]))
    assert not list(Path(warehouse, "_swaps", SCORES.name).iterdir())


def test_upsert_handles_null_partition(spark, warehouse):
    table = KeyedTable(spark, warehouse, replace(SCORES, keys=["name"]))
    for name in "ab":
        table.upsert(make_df(spark, SCORES.schema, [(name, None, 1)]))
    assert sorted(to_tuples(table.read(), "name")) == [("a",), ("b",)]


def test_staging_append_is_atomic_and_idempotent(spark, staging):
    df = make_df(spark, LEFT.schema, [(1, "2025-03-03 23:59"), (2, None)])
    with pytest.raises(Exception, match="lost task"):
        staging.append(
            {
                LEFT: df,
                RIGHT: df.withColumn("number", raise_error("lost task").cast("int")),
            },
            "b",
        )
    assert staging.read(LEFT).isEmpty()

    for _ in range(2):
        staging.append({LEFT: df, RIGHT: df}, "b")
    for table in (LEFT, RIGHT):
        assert sorted(to_tuples(staging.read(table), "number", "day")) == [
            (1, MONDAY),
            (2, None),
        ]
    assert staging.days(LEFT) == [MONDAY]


def test_committed_attempts_for_same_batch_are_deduplicated(spark, staging):
    attempts = [staging.begin("b"), staging.begin("b")]
    for attempt in attempts:
        attempt.write(LEFT, make_df(spark, LEFT.schema, [(1, None)]))
        attempt.commit()
    assert staging.read(LEFT).count() == 1


def test_staging_rejects_path_traversal_in_batch_name(staging):
    with pytest.raises(ValueError):
        staging.begin("../elsewhere")


def test_tables_resolve_by_name_in_staging_and_catalog(spark, staging):
    weather_df = make_weather_df(spark, reading(temperature=5))
    staging.append({STAGED_WEATHER: weather_df})
    weather_df.createOrReplaceTempView("catalogued_weather")
    assert to_tuples(
        weather_dashboard_series(spark, staging.folder.path), "point_no", "temperature"
    ) == [(1, 5)]
    assert to_multiset(read_table(spark, None, "catalogued_weather")) == to_multiset(
        weather_df
    )


def test_dashboard_series_is_empty_when_metric_column_is_missing(
    spark, tables, tmp_path
):
    for table_name, query in (
        ("raw_weather_data", weather_dashboard_series),
        ("raw_traffic_data", traffic_dashboard_series),
    ):
        spark.range(3).write.parquet(str(tmp_path / f"{table_name}.parquet"))
        assert query(spark, str(tmp_path)).isEmpty()
        assert query(spark, str(tmp_path)).dtypes == query(spark, tables).dtypes


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )
    with working_copy(spark.range(3), "numbers") as temp_df:
        file = Path(temp_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.exists()


def test_iteration_checkpoint_keeps_only_latest_state(spark):
    checkpoint = IterationCheckpoint("numbers")
    first_df = checkpoint.store(spark.range(3))
    file = Path(first_df.inputFiles()[0].removeprefix("file://"))
    assert to_tuples(checkpoint.store(first_df.filter("id = 2")), "id") == [(2,)]
    assert not file.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "anything")


def test_failed_folder_removal_warns_without_raising(
    spark, tmp_path, monkeypatch, caplog
):
    folder = ManagedFolder(spark, str(tmp_path), "landing")
    monkeypatch.setattr(
        folder, "_files", Mock(delete=Mock(side_effect=Py4JError("permission denied")))
    )
    folder.remove()
    assert "Could not remove" in caplog.text
