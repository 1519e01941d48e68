"""Streaming output is independent of arrival order, batch size and restarts."""

import random
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from citymetrics.functions.times import utc
from citymetrics.plans.ingest.expected_sql import TRAFFIC_LANDING_LOAD
from citymetrics.plans.ingest.hourly import TRAFFIC_FEED, read_rejected_requests
from citymetrics.plans.ingest.landing_loads import (
    WEATHER_FILE_LEDGER,
    read_loaded_pairs,
)
from citymetrics.schemas import (
    LANDED_FILE_SCHEMA,
    REQUEST_SCHEMA,
    TRAFFIC,
    VERTICES,
    WEATHER,
)
from citymetrics.sources.landing import stream_landing
from citymetrics.sources.staging import (
    STAGED_TRAFFIC,
    STAGED_VERTICES,
    STAGED_WEATHER,
    Load,
)
from citymetrics.sources.tables import stream_table
from citymetrics.streaming import (
    alerts,
    expected_sql,
    ingest,
    jams,
    journal,
    traffic,
    weather,
)
from citymetrics.streaming.journal import Journal
from citymetrics.streaming.queries import stream_traffic_landing_load
from citymetrics.streaming.running import StreamOptions
from tests.comparing import (
    assert_same_table,
    to_multiset,
    list_data_files,
    run_sql,
    to_tuples,
)
from tests.rows import (
    make_landed_file_df,
    make_df,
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
    make_weather_df,
    make_weather_csv_record,
)

INJECTED_FAILURE_MESSAGE = "stopped for the test"


class StreamHarness:
    """Restarts a streaming job from its checkpoint after each write to its input directories."""

    def __init__(self, spark, base_dir, start, schemas, *args):
        self.inboxes = [base_dir / f"inbox-{i}" for i in range(len(schemas))]
        for input_dir in self.inboxes:
            input_dir.mkdir()
        streams = [
            stream_table(spark, str(input_dir), schema)
            for input_dir, schema in zip(self.inboxes, schemas)
        ]
        self.start = lambda: start(
            *streams, *args, StreamOptions(str(base_dir / "checkpoint"))
        )

    def deliver(self, *batches: DataFrame | pa.Table | None):
        for input_dir, batch in zip(self.inboxes, batches):
            if batch is not None:
                table = batch.toArrow() if isinstance(batch, DataFrame) else batch
                pq.write_table(
                    table, input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
                )
        query = self.start()
        query.awaitTermination()
        return query


def inject_failure_after(
    patch: pytest.MonkeyPatch, target_class: type, method_name: str
) -> None:
    """Patch a method to raise OSError after the original call completes."""
    original = getattr(target_class, method_name)

    def call_then_fail(*args):
        original(*args)
        raise OSError(INJECTED_FAILURE_MESSAGE)

    patch.setattr(target_class, method_name, call_then_fail)


@pytest.mark.parametrize(
    ("start", "layouts", "table", "sql"),
    [
        (
            weather.start_three_hour_facts,
            [WEATHER],
            weather.THREE_HOUR_FACTS,
            expected_sql.STREAM_WEATHER_FACTS_3H,
        ),
        (
            weather.start_gated_daily_facts,
            [WEATHER],
            weather.DAILY_FACTS,
            expected_sql.STREAM_WEATHER_DAILY_GATE,
        ),
        (
            weather.start_deduplication,
            [WEATHER],
            weather.DISTINCT_OBSERVATIONS,
            expected_sql.STREAM_WEATHER_DEDUP,
        ),
        (
            weather.start_current_conditions,
            [WEATHER],
            weather.CURRENT_CONDITIONS,
            expected_sql.STREAM_CURRENT_CONDITIONS,
        ),
        (
            traffic.start_sliding_speeds,
            [TRAFFIC],
            traffic.SLIDING_SPEEDS,
            expected_sql.STREAM_SPEED_SLIDING,
        ),
        (
            traffic.start_segment_facts,
            [TRAFFIC, VERTICES],
            traffic.SEGMENT_TOTALS,
            expected_sql.STREAM_TRAFFIC_FACTS,
        ),
        (
            alerts.start_jam_alerts,
            [TRAFFIC, WEATHER],
            alerts.ALERTS,
            expected_sql.STREAM_BAD_WEATHER_JAM_ALERTS,
        ),
        (
            jams.start_sessions,
            [TRAFFIC],
            jams.SESSIONS,
            expected_sql.STREAM_CONGESTION_SESSIONS,
        ),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_output_matches_sql_with_out_of_order_rows_and_batch_replay(
    spark, tables, tmp_path, warehouse, monkeypatch, start, layouts, table, sql
):
    rng = random.Random(5)
    sources = [pq.read_table(f"{tables}/{layout.table}.parquet") for layout in layouts]
    shuffled = [
        source.take(rng.sample(range(len(source)), len(source))) for source in sources
    ]
    harness = StreamHarness(
        spark, tmp_path, start, [layout.schema for layout in layouts], warehouse
    )

    # Force every subsequent batch to compact the date partitions it touches.
    monkeypatch.setattr(journal, "MOST_PIECES", 1)

    harness.deliver(*[source[: len(source) // 2] for source in shuffled])
    rows_before_failure = to_multiset(read_published(spark, warehouse, table))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match=INJECTED_FAILURE_MESSAGE
    ):
        inject_failure_after(patch, Load, "write")
        harness.deliver(*[source[len(source) // 2 :] for source in shuffled])
    assert to_multiset(read_published(spark, warehouse, table)) == rows_before_failure
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match=INJECTED_FAILURE_MESSAGE
    ):
        inject_failure_after(patch, Journal, "commit")
        harness.deliver()
    harness.deliver()
    assert_same_table(
        read_published(spark, warehouse, table).toArrow(), run_sql(sql, tables)
    )


def read_published(spark, warehouse: str, table) -> DataFrame:
    if table is traffic.SEGMENT_TOTALS:
        return traffic.read_segment_facts(spark, warehouse).drop("load_timestamp")
    return Journal(spark, warehouse, table).read().drop("load_timestamp")


LONG_AGO = "2025-10-21 12:00"


@pytest.mark.parametrize(
    ("start", "layouts", "late_row", "rows_written"),
    [
        (weather.start_deduplication, [WEATHER], reading(LONG_AGO), 1),
        (
            traffic.start_segment_facts,
            [TRAFFIC, VERTICES],
            observation(9999, LONG_AGO),
            2,
        ),
        (alerts.start_jam_alerts, [TRAFFIC, WEATHER], observation(9999, LONG_AGO), 1),
        (jams.start_sessions, [TRAFFIC], observation(9999, LONG_AGO), 1),
    ],
    ids=["observations", "facts", "alerts", "sessions"],
)
def test_late_row_writes_only_changed_rows(
    spark, tables, tmp_path, warehouse, start, layouts, late_row, rows_written
):
    harness = StreamHarness(
        spark, tmp_path, start, [layout.schema for layout in layouts], warehouse
    )
    harness.deliver(
        *[pq.read_table(f"{tables}/{layout.table}.parquet") for layout in layouts]
    )
    files_before = list_data_files(warehouse)
    vertex_df = make_vertex_df(spark, vertex(9999)) if VERTICES in layouts else None
    query = harness.deliver(make_df(spark, layouts[0].schema, [late_row]), vertex_df)

    new_file_metadata = [
        pq.read_metadata(Path(warehouse, name))
        for name in list_data_files(warehouse) - files_before
    ]
    assert files_before < list_data_files(warehouse)
    assert sum(metadata.num_rows for metadata in new_file_metadata) == rows_written
    assert not query.lastProgress["stateOperators"]


def test_aggregates_include_arbitrarily_late_rows(spark, tmp_path, warehouse):
    harness = StreamHarness(
        spark, tmp_path, weather.start_three_hour_facts, [WEATHER.schema], warehouse
    )
    harness.deliver(
        make_weather_df(spark, reading("2025-03-01", 1), reading("2026-03-01", 1))
    )
    harness.deliver(make_weather_df(spark, reading("2025-03-01 02:00", 3)))
    facts_df = read_published(spark, warehouse, weather.THREE_HOUR_FACTS)
    assert sorted(to_tuples(facts_df, "avg_temp")) == [(1,), (2,)]


def test_late_vertex_replaces_provisional_fact(spark, tmp_path, warehouse):
    harness = StreamHarness(
        spark,
        tmp_path,
        traffic.start_segment_facts,
        [TRAFFIC.schema, VERTICES.schema],
        warehouse,
    )
    harness.deliver(None, make_vertex_df(spark, vertex(1, 10)))
    assert traffic.read_segment_facts(spark, warehouse).isEmpty()
    harness.deliver(make_traffic_df(spark, observation(1)), None)
    assert to_tuples(
        traffic.read_segment_facts(spark, warehouse), "rough_latitude"
    ) == [(10,)]
    harness.deliver(None, make_vertex_df(spark, vertex(1, 12, extracted=None)))
    assert to_tuples(
        traffic.read_segment_facts(spark, warehouse), "rough_latitude"
    ) == [(11,)]


def test_late_row_merges_sessions_across_midnight(spark, tmp_path, warehouse):
    harness = StreamHarness(
        spark, tmp_path, jams.start_sessions, [TRAFFIC.schema], warehouse
    )
    other_road_class_rows = [
        observation(
            10 + hour, utc("2025-02-28 20:00") + timedelta(hours=hour), frc="FRC2"
        )
        for hour in range(40)
    ]
    harness.deliver(
        make_traffic_df(
            spark,
            observation(1, "2025-03-01 23:00"),
            observation(2, "2025-03-02 00:30"),
            *other_road_class_rows,
        )
    )
    assert sorted(to_tuples(jams.read_sessions(spark, warehouse), "observations")) == [
        (1,),
        (1,),
        (40,),
    ]
    harness.deliver(make_traffic_df(spark, observation(3, "2025-03-02 00:00", speed=5)))
    sessions_df = jams.read_sessions(spark, warehouse)
    assert sorted(
        to_tuples(sessions_df, "observations", "first_seen", "min_speed")
    ) == [
        (3, utc("2025-03-01 23:00"), 5),
        (40, utc("2025-02-28 20:00"), 30),
    ]


def test_late_weather_creates_then_updates_next_day_alert(spark, tmp_path, warehouse):
    harness = StreamHarness(
        spark,
        tmp_path,
        alerts.start_jam_alerts,
        [TRAFFIC.schema, WEATHER.schema],
        warehouse,
    )
    harness.deliver(make_traffic_df(spark, observation(1, "2025-03-02 00:30")), None)
    for event_time, condition in (
        ("2025-03-01 23:00", "Fog"),
        ("2025-03-01 23:10", "Snow"),
    ):
        harness.deliver(
            None, make_weather_df(spark, reading(event_time, weather_main=condition))
        )
        assert to_tuples(
            Journal(spark, warehouse, alerts.ALERTS).read(), "weather_main"
        ) == [(condition,)]


def test_responses_are_staged_exactly_once_despite_failures_before_and_after_commit(
    spark, tmp_path, staging, monkeypatch
):
    harness = StreamHarness(
        spark,
        tmp_path,
        ingest.start_request_ingest,
        [REQUEST_SCHEMA],
        TRAFFIC_FEED,
        staging,
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Load, "commit", Mock(side_effect=OSError))
        harness.deliver(
            make_request_df(
                spark, make_request(1, make_traffic_response()), make_request(2, None)
            )
        )
    assert staging.batches() == []
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_after(patch, Load, "commit")
        harness.deliver()
    query = harness.deliver()

    assert staging.batches() == [f"stream-{query.id}-0"]
    assert (
        staging.read(STAGED_TRAFFIC).count()
        == staging.read(STAGED_VERTICES).count()
        == 1
    )
    assert to_tuples(
        read_rejected_requests(TRAFFIC_FEED, staging), "fetch_id", "reason"
    ) == [(2, "bad_json")]


def test_running_stream_ingests_csv_files_on_arrival(spark, tmp_path, staging):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    options = StreamOptions(
        str(tmp_path / "checkpoint"), every=timedelta(milliseconds=100)
    )
    query = ingest.start_weather_file_ingest(
        stream_landing(spark, str(landing_dir)), staging, options
    )
    try:
        for file_number in (1, 2):
            (tmp_path / "draft").write_text(
                f"header\n{make_weather_csv_record(city_id=str(file_number))}\n"
            )
            (tmp_path / "draft").rename(landing_dir / f"A ville {file_number}.csv")
            query.processAllAvailable()
            assert staging.read(STAGED_WEATHER).count() == file_number
    finally:
        query.stop()


def test_paired_traffic_files_can_arrive_in_separate_batches(spark, tmp_path, staging):
    start = ingest.start_traffic_file_ingest
    harness = StreamHarness(spark, tmp_path, start, [LANDED_FILE_SCHEMA], staging)
    first_pair = list(make_traffic_file_pair("one", road_id(1), [road_id(1)]).items())
    second_pair = list(
        make_traffic_file_pair("two", road_id(2), [road_id(2)] * 2).items()
    )
    harness.deliver(make_landed_file_df(spark, dict([first_pair[0], second_pair[1]])))
    assert read_loaded_pairs(staging).isEmpty()
    harness.deliver(make_landed_file_df(spark, dict([first_pair[1], second_pair[0]])))
    harness.deliver(
        make_landed_file_df(
            spark, make_traffic_file_pair("a-late-copy", road_id(1), [])
        )
    )
    loaded_pairs = to_tuples(read_loaded_pairs(staging), "id", "vertex_count")
    assert sorted(loaded_pairs) == [(road_id(1), 1), (road_id(2), 2)]


@pytest.mark.parametrize("order", [[[1], [2], [3]], [[3, 2], [1]]])
def test_dependent_file_pairs_load_in_any_order(spark, tmp_path, staging, order):
    start = ingest.start_traffic_file_ingest
    harness = StreamHarness(spark, tmp_path, start, [LANDED_FILE_SCHEMA], staging)
    for pair_numbers in order:
        pairs = [
            make_traffic_file_pair(str(n), road_id(n), [road_id(max(n - 1, 1))])
            for n in pair_numbers
        ]
        harness.deliver(
            make_landed_file_df(
                spark, dict(file for pair in pairs for file in pair.items())
            )
        )
    assert sorted(to_tuples(read_loaded_pairs(staging), "id")) == [
        (road_id(n),) for n in (1, 2, 3)
    ]


def test_landing_ingest_records_empty_file_as_loaded(spark, tmp_path, staging):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "empty.csv").touch()
    options = StreamOptions(str(tmp_path / "checkpoint"))
    query = ingest.start_landing_ingest(
        "weather", str(tmp_path / "landing"), staging, options
    )
    query.awaitTermination()
    assert to_tuples(staging.read(WEATHER_FILE_LEDGER), "status") == [("loaded",)]


def test_streaming_traffic_file_load_matches_batch_load(spark, tables):
    streamed_df = stream_traffic_landing_load(spark, tables)
    assert_same_table(streamed_df.toArrow(), run_sql(TRAFFIC_LANDING_LOAD, tables))
