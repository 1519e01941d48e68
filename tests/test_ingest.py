import io
import urllib.error
import urllib.request
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from citymetrics.functions.times import utc
from citymetrics.operators.integrity import IntegrityError
from citymetrics.plans.ingest import landing_loads, polling
from citymetrics.plans.ingest.expected_sql import TRAFFIC_LANDING_LOAD
from citymetrics.plans.ingest.hourly import (
    TRAFFIC_FEED,
    WEATHER_FEED,
    read_rejected_requests,
    run_hourly_ingest,
)
from citymetrics.plans.ingest.queries import (
    traffic_landing_load,
    traffic_landing_refusals,
)
from citymetrics.plans.ingest.table_loads import (
    append_traffic,
    validate_traffic_batch,
    select_matching_vertices,
)
from citymetrics.schemas import TARGET_SCHEMA
from citymetrics.sources.services import FetchPolicy, HttpTransport
from citymetrics.sources.staging import (
    STAGED_TRAFFIC,
    STAGED_VERTICES,
    STAGED_WEATHER,
    Load,
    Staging,
)
from tests.comparing import (
    assert_same_table,
    to_multiset,
    records,
    run_sql,
    count_shuffled_rows,
    to_tuples,
)
from tests.rows import (
    make_df,
    observation,
    make_request,
    make_request_df,
    road_id,
    make_traffic_response,
    make_traffic_df,
    make_traffic_file_pair,
    vertex,
    make_vertex_df,
    make_weather_response,
    make_weather_csv_record,
)

# Dummy key for tests, not a real credential.
API_KEY = "not/a-real-key"


def write_landing_files(folder: Path, contents_by_path: dict[str, str]) -> None:
    for name, text in contents_by_path.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())


def reasons_by_folder(staging: Staging, ledger) -> dict[str, str | None]:
    file_statuses = to_tuples(
        landing_loads.read_file_statuses(staging, ledger), "file_path", "reason"
    )
    return {Path(path).parent.name: reason for path, reason in file_statuses}


def test_poll_deduplicates_requests_retries_and_stores_each_response_once(
    spark, staging, tmp_path
):
    call_log = tmp_path / "calls"
    payload = make_weather_response(name='"Aville"')

    def transport(url: str, timeout: float) -> tuple[int, str]:
        with call_log.open("a") as file:
            file.write(f"{url} {timeout}\n")
        if "Dead" in url:
            raise ConnectionError(f"could not reach {url}&appid={API_KEY}")
        return (
            (503, "busy")
            if "Flaky" in url and call_log.read_text().count("Flaky") < 3
            else (200, payload)
        )

    cities = {1: "Aville", 2: "Aville", 3: "Flaky", 4: "Dead", 5: ""}
    targets = make_df(
        spark,
        TARGET_SCHEMA,
        [
            *[(target_id, "weather", city) for target_id, city in cities.items()],
            (6, "traffic", "Aville", "1,2"),
        ],
    )
    request_log = Staging(spark, str(tmp_path / "log"))
    policy = FetchPolicy(retry_delay=timedelta(0), tasks=2)
    for _ in range(2):
        requests = polling.poll(
            targets, "weather", transport, request_log, utc("2025-03-01"), policy
        )

    assert sorted(
        to_tuples(requests, "target_id", "attempt", "http_status", "error")
    ) == [
        (1, 1, 200, None),
        (2, 1, 200, None),
        *[
            (3, attempt, status, None)
            for attempt, status in enumerate([503, 503, 200], start=1)
        ],
        *[(4, attempt, None, "ConnectionError") for attempt in range(1, 5)],
    ]
    assert [line.split()[1] for line in call_log.read_text().splitlines()] == [
        "10.0"
    ] * 8
    assert request_log.read(polling.ATTEMPTS).count() == 8
    assert API_KEY not in str(records(request_log.read(polling.ATTEMPTS)))
    assert to_tuples(
        request_log.read(polling.POLLERS).filter("url IS NULL"), "target_id", "problem"
    ) == [(5, "no_location")]

    locations = (request_log.folder.path, None, staging.folder.path)
    run_hourly_ingest(spark, WEATHER_FEED, *locations, since=utc("2025-03-01 01:00"))
    assert staging.read(STAGED_WEATHER).isEmpty()
    run_hourly_ingest(spark, WEATHER_FEED, *locations, since=utc("2025-03-01 00:00"))
    assert to_multiset(staging.read(STAGED_WEATHER), "city_name") == {("Aville",): 3}


def test_traffic_poll_interrupted_during_retry_delay_skips_completed_requests(
    spark, tmp_path
):
    call_log = tmp_path / "calls"
    payload = make_traffic_response()

    def transport(url: str, timeout: float) -> tuple[int, str]:
        point = url.partition("point=")[2].partition("&")[0]
        with call_log.open("a") as file:
            file.write(f"{point}\n")
        is_busy = point == "3%2C4" and call_log.read_text().count(point) == 1
        return (503, "busy") if is_busy else (200, payload)

    targets = make_df(
        spark, TARGET_SCHEMA, [(1, "traffic", "A", "1,2"), (2, "traffic", "A", "3,4")]
    )
    request_log = Staging(spark, str(tmp_path / "log"))
    sleep = Mock(side_effect=[OSError, None])
    poll_args = (
        targets,
        "traffic",
        transport,
        request_log,
        utc("2025-03-01"),
        FetchPolicy(sleep=sleep),
    )
    with pytest.raises(OSError):
        polling.poll(*poll_args)
    requests = polling.poll(*poll_args)

    assert sorted(to_tuples(requests, "target_id", "attempt", "http_status")) == [
        (1, 1, 200),
        (2, 1, 503),
        (2, 2, 200),
    ]
    assert sorted(call_log.read_text().split()) == ["1%2C2", "3%2C4", "3%2C4"]
    sleep.assert_called_with(300)


def test_transport_sends_api_key_and_redacts_it_from_output(monkeypatch):
    def raise_unauthorized(url: str, timeout: float):
        assert (url, timeout) == (
            "https://weather.invalid/?q=A&appid=not%2Fa-real-key",
            10,
        )
        raise urllib.error.HTTPError(
            url, 401, "no", None, io.BytesIO(f"{API_KEY} in {url}".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_unauthorized)
    transport = HttpTransport("appid", API_KEY)
    assert transport("https://weather.invalid/?q=A", 10) == (
        401,
        "*** in https://weather.invalid/?q=A&appid=***",
    )
    assert API_KEY not in repr(transport)
    with pytest.raises(ValueError):
        HttpTransport("appid", "")


def test_failed_ingest_commits_nothing_and_retries_are_idempotent(
    spark, staging, tmp_path, monkeypatch
):
    requests_path = str(tmp_path / "requests")
    landing = tmp_path / "landing"
    write_landing_files(landing, {"foreign.csv": "not the job's own"})
    two_vertex_payload = make_traffic_response([(1, 2), (3, 4)])
    make_request_df(
        spark, make_request(1, two_vertex_payload), make_request(2, "<html>")
    ).write.parquet(requests_path)

    def run_ingest() -> None:
        run_hourly_ingest(
            spark, TRAFFIC_FEED, requests_path, str(landing), staging.folder.path
        )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Load, "commit", Mock(side_effect=OSError))
        run_ingest()
    assert (
        staging.read(STAGED_TRAFFIC).isEmpty()
        and staging.read(STAGED_VERTICES).isEmpty()
    )
    paths_after_failure = set(landing.iterdir())
    assert len(paths_after_failure) == 2

    run_ingest()
    make_request_df(spark, make_request(3, two_vertex_payload)).write.mode(
        "append"
    ).parquet(requests_path)
    run_ingest()
    assert sorted(to_tuples(staging.read(STAGED_TRAFFIC), "fetch_id")) == [(1,), (3,)]
    assert staging.read(STAGED_VERTICES).count() == 4
    assert to_tuples(
        read_rejected_requests(TRAFFIC_FEED, staging), "reason", "payload"
    ) == [("bad_json", "<html>")]
    assert set(landing.iterdir()) == paths_after_failure


def test_weather_landing_load_is_idempotent_and_preserves_source_files(
    spark, staging, tmp_path
):
    landing = tmp_path / "landing"
    valid_record = make_weather_csv_record(city_name="Ünï", humidity="80")
    invalid_csv = f"header\n{valid_record}\n{make_weather_csv_record(humidity='0.9')}\n"
    write_landing_files(
        landing,
        {
            'good/A, "b"+100% c.csv': f"header\n{valid_record}\n{valid_record}\n",
            "bad/x.csv": invalid_csv,
            "other/x.txt": "?",
        },
    )
    (landing / "latin").mkdir()
    (landing / "latin/x.csv").write_bytes(f"header\n{valid_record}\n".encode("latin-1"))
    files = set(landing.rglob("*"))

    for _ in range(2):
        landing_loads.run_weather_landing_load(spark, str(landing), staging.folder.path)

    staged = to_tuples(staging.read(STAGED_WEATHER), "file_path", "city_name")
    assert [(Path(path).name, city) for path, city in staged] == [
        ('A, "b"+100% c.csv', "Ünï")
    ] * 2
    file_statuses = landing_loads.read_file_statuses(
        staging, landing_loads.WEATHER_FILE_LEDGER
    )
    assert set(to_tuples(file_statuses.select("reason", "detail"))) == {
        (None, None),
        ("bad_integer", "record 2, column humidity"),
        ("bad_encoding", None),
    }
    assert to_tuples(file_statuses.filter("reason = 'bad_integer'"), "csv_text") == [
        (invalid_csv,)
    ]
    assert set(landing.rglob("*")) == files


def test_load_fails_on_missing_landing_path(spark, staging, tmp_path):
    with pytest.raises(FileNotFoundError):
        landing_loads.run_weather_landing_load(
            spark, str(tmp_path / "nowhere"), staging.folder.path
        )


def test_traffic_load_records_rejection_reasons_and_defers_unpaired_files(
    spark, staging, tmp_path
):
    append_traffic(
        make_traffic_df(spark, observation(1, "2025-02-01")),
        make_vertex_df(spark),
        staging,
        "history",
    )
    main_file, coord_file = (
        {path: text}
        for path, text in make_traffic_file_pair(
            "half", road_id(7), [road_id(7)]
        ).items()
    )
    landing = tmp_path / "landing"
    write_landing_files(
        landing,
        {
            **make_traffic_file_pair(
                "first", road_id(2).upper(), [road_id(2), road_id(1), ""]
            ),
            **make_traffic_file_pair("second", road_id(2), [road_id(2)]),
            **make_traffic_file_pair("stored", road_id(1), []),
            **make_traffic_file_pair("stranger", road_id(3), [road_id(2)]),
            **make_traffic_file_pair("slow", road_id(4), [road_id(4)], speed="slow"),
            **make_traffic_file_pair("nameless", "", []),
            **dict.fromkeys(make_traffic_file_pair("hollow", "", []), "header\n"),
            "stray/notes.csv": "header\n",
            **main_file,
        },
    )
    landing_loads.run_traffic_landing_load(spark, str(landing), staging.folder.path)
    assert reasons_by_folder(staging, landing_loads.TRAFFIC_FILE_LEDGER) == {
        "first": None,
        "second": "repeated",
        "stored": "already_stored",
        "stranger": "unknown_parent",
        "slow": "bad_decimal",
        "nameless": "null_key",
        "hollow": "not_one_observation",
        "stray": "unknown_kind",
        "half": "unpaired",
    }
    assert set(to_tuples(staging.read(STAGED_VERTICES), "traffic_data_id", "day")) == {
        (road_id(2), date(2025, 3, 1)),
        (road_id(1), date(2025, 2, 1)),
        (None, None),
    }

    write_landing_files(landing, coord_file)
    landing_loads.run_traffic_landing_load(spark, str(landing), staging.folder.path)
    assert sorted(to_tuples(staging.read(STAGED_TRAFFIC), "id")) == [
        (road_id(number),) for number in (1, 2, 3, 7)
    ]


@pytest.mark.parametrize(
    ("numbers", "parent", "violation"),
    [([1], 1, "already_stored"), ([2, 2], 2, "repeated"), ([2], 3, "unknown_parent")],
)
def test_batch_with_key_violation_is_not_committed(
    spark, staging, numbers, parent, violation
):
    append_traffic(
        make_traffic_df(spark, observation(1)),
        make_vertex_df(spark, vertex(None)),
        staging,
        "first",
    )
    with pytest.raises(IntegrityError, match=violation):
        append_traffic(
            make_traffic_df(spark, *map(observation, numbers)),
            make_vertex_df(spark, vertex(parent)),
            staging,
            "next",
        )
    assert staging.batches() == ["first"]


def test_batch_selection_and_validation_shuffle_vertices_once(spark, staging):
    observations = make_traffic_df(spark, observation(1), observation(2, "2025-03-02"))
    vertices = make_vertex_df(spark, *map(vertex, [1, 2] * 250 + [3, None]))
    batch = validate_traffic_batch(
        observations, select_matching_vertices(observations, vertices), staging
    )
    assert count_shuffled_rows(batch[STAGED_VERTICES]) < 550
    assert to_multiset(batch[STAGED_VERTICES], "traffic_data_id", "day") == {
        (road_id(number), date(2025, 3, number)): 250 for number in (1, 2)
    }


def test_every_traffic_landing_file_is_either_loaded_or_rejected(spark, tables):
    all_files = run_sql("SELECT file_path FROM traffic_landing", tables)
    main_paths = [
        path
        for (path,) in to_tuples(run_sql(TRAFFIC_LANDING_LOAD, tables), "file_path")
    ]
    loaded_paths = {
        *main_paths,
        *("coord_traffic".join(path.rsplit("main_traffic", 1)) for path in main_paths),
    }
    rejections = to_tuples(
        traffic_landing_refusals(spark, tables), "file_path", "reason"
    )
    assert sorted(path for path, reason in rejections if reason) == sorted(
        path for (path,) in to_tuples(all_files) if path not in loaded_paths
    )


def test_traffic_load_does_not_rely_on_broadcast_joins(spark, tables, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    loaded_df = traffic_landing_load(spark, tables)
    assert_same_table(loaded_df.toArrow(), run_sql(TRAFFIC_LANDING_LOAD, tables))
