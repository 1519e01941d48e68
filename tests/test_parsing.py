"""Test JSON response and landed CSV parsing on synthetic inputs, many deliberately malformed."""

import csv
import io
import json
import random
from decimal import Decimal

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from citymetrics.functions.times import utc
from citymetrics.plans.quality.feeds import build_field_inventory
from citymetrics.schemas import OBSERVED_AT, VERTICES
from citymetrics.sources.answers import (
    explode_vertices,
    flatten_traffic,
    flatten_weather,
)
from citymetrics.sources.csv_sets import read_csv_set, write_csv_set
from citymetrics.sources.landing import data_records, parse_files
from tests.comparing import to_multiset, records, to_tuples
from tests.rows import (
    make_landed_file_df,
    make_df,
    make_request,
    make_request_df,
    make_traffic_response,
    make_weather_response,
)

edge_case_text = st.text(' ,"\r\n\t\0\ufeff#\\aé\U00020bb7', max_size=5)
# Skip shrinking: every example runs a Spark job, so shrinking a failure would take minutes.
SPARK_HYPOTHESIS_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, phases=[Phase.generate]
)


def make_numbered_requests(spark, payloads):
    return make_request_df(
        spark, *[make_request(i, payload) for i, payload in enumerate(payloads)]
    )


def test_flatten_weather_reports_first_rejection_reason(spark):
    cases = {
        make_weather_response(): (None, None),
        make_weather_response(weather='"none"', unknown="[1e999]"): (None, None),
        None: ("bad_json", None),
        "null": ("bad_json", None),
        make_weather_response() + ",0]": ("bad_json", None),
        make_weather_response(id="NaN"): ("bad_json", None),
        make_weather_response(id="01"): ("bad_json", None),
        make_weather_response(main="{1: 2}"): ("bad_json", None),
        make_weather_response().replace('"', "'"): ("bad_json", None),
        make_weather_response().replace("coord", "Coord"): ("missing_block", "coord"),
        make_weather_response(sys='""', wind="null", id='"x"'): (
            "missing_block",
            "wind",
        ),
        make_weather_response(main='{"humidity": 64.0, "sea_level": 1e2}'): (
            "bad_value",
            "humidity",
        ),
        make_weather_response(main='{"temp": [1]}'): ("bad_value", "temperature"),
        make_weather_response(weather='[{"icon": {}}]'): ("bad_value", "weather_icon"),
        make_weather_response(dt="-1"): ("bad_value", OBSERVED_AT),
    }
    assert to_tuples(
        flatten_weather(make_numbered_requests(spark, cases)), "reason", "detail"
    ) == list(cases.values())


def test_failed_request_is_rejected_regardless_of_payload(spark):
    requests_df = make_request_df(
        spark,
        *[
            make_request(1, make_weather_response(), http_status=code)
            for code in (None, 500)
        ],
    )
    assert (
        to_tuples(flatten_weather(requests_df), "reason", "detail")
        == [("request_failed", None)] * 2
    )


def test_weather_values_are_parsed_from_raw_text(spark):
    response = make_weather_response(
        name="12.50",
        main='{"temp": 1, "temp": "-1.2345675", "feels_like": 0.00000049999999999999999999}',
        weather='[{"description": " \\u00e9 \\"1\\", 2 "}, {"id": "ignored"}]',
        sys='{"sunrise": 0, "sunset": "86400", "country": ""}',
    )
    [row] = records(flatten_weather(make_numbered_requests(spark, [response])))
    expected = {
        "reason": None,
        "city_name": "12.50",
        "temperature": Decimal("-1.234568"),
        "feels_like": 0,
        "weather_description": ' é "1", 2 ',
        "weather_id": None,
        "sunrise_utc": None,
        "sunset_utc": utc("1970-01-02"),
        "country": None,
    }
    assert {name: row[name] for name in expected} == expected


def test_large_response_is_not_truncated(spark):
    response = make_weather_response(bulletin=json.dumps('line "7"\n' * 50_000), id="5")
    assert to_tuples(
        flatten_weather(make_numbered_requests(spark, [response])), "reason", "city_id"
    ) == [(None, 5)]


def test_json_validation_matches_stdlib_parser(spark):
    rng = random.Random(2)
    valid_json = '{"a": [1.5e3, -0, "x\\"\\u00e9", true], "b": {"c": null, "7": 10}}'

    def mutate_json() -> str:
        position = rng.randrange(len(valid_json) + 1)
        return (
            valid_json[:position]
            + rng.choice(["", *'"\\,:{}[]-.0e \t\x01'])
            + valid_json[position + rng.randint(0, 2) :]
        )

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    payloads = sorted({mutate_json() for _ in range(4000)})
    requests_df = make_numbered_requests(spark, payloads)
    parseable_payloads = {
        payload
        for payload, reason in to_tuples(
            flatten_weather(requests_df), "payload", "reason"
        )
        if reason != "bad_json"
    }
    assert parseable_payloads == set(filter(is_json_object, payloads))

    inventory_df = build_field_inventory({"weather": requests_df}).filter(
        "json_path = 'a'"
    )
    assert sum(row["requests"] for row in records(inventory_df)) == sum(
        "a" in json.loads(text) for text in parseable_payloads
    )


def test_flatten_traffic_reports_first_rejection_reason(spark):
    cases = {
        make_traffic_response(): (None, None),
        '{"flowSegmentData": []}': ("no_segment", None),
        '{"flowSegmentData": {"coordinates": {"coordinate": {}}}}': (
            "no_vertices",
            None,
        ),
        make_traffic_response([], currentSpeed="slow"): ("no_vertices", None),
        make_traffic_response([(100, 0)], roadClosure=1): ("bad_value", "roadclosure"),
        make_traffic_response([(0, 1000), (100, 0)]): ("bad_value", "latitude"),
        make_traffic_response([(None, {})]): ("bad_value", "longitude"),
    }
    assert to_tuples(
        flatten_traffic(make_numbered_requests(spark, cases)), "reason", "detail"
    ) == list(cases.values())


def test_identical_payloads_get_distinct_deterministic_ids(spark):
    flattened_df = flatten_traffic(
        make_numbered_requests(spark, [make_traffic_response([(1, 2), (1, 2)])] * 2)
    )
    ids = to_tuples(flattened_df, "id")
    assert len(set(ids)) == 2
    assert to_multiset(
        explode_vertices(flattened_df), "traffic_data_id"
    ) == dict.fromkeys(ids, 2)


def test_csv_parser_handles_edge_cases(spark):
    cases = {
        "": [],
        "header": [],
        "header\r\n a ,\r\n": [[" a ", ""]],
        "header\n\n\n": [[""], [""]],
        "header\na\rb\r": [["a\rb\r"]],
        'header\n"","""",x': [["", '"', "x"]],
        'header\na,"open,\n""b\n': [["a", 'open,\n"b\n']],
    }
    files_df = make_landed_file_df(spark, {text: text for text in cases})
    assert (
        dict(to_tuples(files_df.select("csv_text", data_records().alias("records"))))
        == cases
    )


@settings(SPARK_HYPOTHESIS_SETTINGS, max_examples=15)
@given(
    st.lists(st.lists(edge_case_text, min_size=1, max_size=4), min_size=30),
    st.sampled_from(["\n", "\r\n"]),
)
def test_csv_parser_round_trips_stdlib_writer_output(spark, rows, line_terminator):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    assert to_tuples(
        make_landed_file_df(spark, {"file": buffer.getvalue()}).select(data_records())
    ) == [(rows[1:],)]


def test_parse_files_reports_location_of_every_error(spark):
    files_df = make_landed_file_df(spark, {"file": 'header\n"1\n",2,,x\n1,2\n1,2,,\n'})
    assert to_tuples(parse_files(files_df, VERTICES).selectExpr("inline(faults)")) == [
        (1, "latitude", "1\n", "bad_decimal"),
        (1, "traffic_data_id", "x", "bad_uuid"),
        (2, "*", None, "field_count"),
    ]


@settings(SPARK_HYPOTHESIS_SETTINGS, max_examples=6)
@given(st.lists(st.tuples(edge_case_text, edge_case_text), min_size=150))
def test_csv_set_round_trip_preserves_non_empty_strings(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv") / "set")
    schema = "a string, b string"
    write_csv_set(make_df(spark, schema, rows), path)
    assert sorted(to_tuples(read_csv_set(spark, path, schema).fillna(""))) == sorted(
        rows
    )


def test_write_csv_set_emits_header_empty_nulls_and_utc_offsets(spark, tmp_path):
    df = make_df(
        spark,
        "a string, b int, time timestamp",
        [("x", None, "2025-03-01 00:00:00.000001")],
    )
    write_csv_set(df.coalesce(1), str(tmp_path / "set"))
    [file] = (tmp_path / "set").glob("*.csv")
    assert file.read_text() == "a,b,time\nx,,2025-03-01 00:00:00.000001+00:00\n"


def test_read_csv_set_raises_on_malformed_record_or_missing_path(spark, tmp_path):
    (tmp_path / "part.csv").write_text("humidity\n0.9\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv_set(spark, str(tmp_path), "humidity int").collect()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv_set(spark, str(tmp_path / "missing"), "humidity int")
