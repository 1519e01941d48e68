"""Edge-case rows to append to the sample tables.

All rows are synthetic, and much of the JSON and CSV is deliberately malformed.
"""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from citymetrics.schemas import EXTRACTED_AT, OBSERVED_AT
from tests.rows import (
    make_arrow_table,
    observation,
    reading,
    make_request,
    road_id,
    make_traffic_response,
    make_traffic_file_pair,
    vertex,
    make_weather_response,
    make_weather_csv_record,
)

MAX_DECIMAL = "999999999999.999999"
DAY = "2025-10-26"
NEXT_DAY = "2025-10-27"


def _make_weather_rows() -> list[dict]:
    extremes = {
        "temp_min": f"-{MAX_DECIMAL}",
        "wind_speed": MAX_DECIMAL,
        "humidity": 2**31 - 1,
        "wind_deg": 360,
    }
    descriptions = [None, "", "\uffff", "\U00020bb7", "b ", "b", 'a\r\n"x",\r']
    return [
        {},
        reading(None, 1, extracted=f"{DAY} 23:00"),
        reading(f"{DAY} 10:00", 2, extracted=None),
        reading(
            f"{DAY} 22:00",
            -1.25,
            city_name="",
            country="",
            extracted=f"{DAY} 22:59:59.999999",
        ),
        reading(
            f"{DAY} 22:00",
            -1.3,
            city_name="",
            country="",
            extracted=f"{NEXT_DAY} 00:00",
        ),
        reading("1969-12-31 23:59:59.5", -0.04, temp_min=-1, extracted=f"{DAY} 03:00"),
        # Window boundaries: exactly one window length apart, and one microsecond either side.
        *[
            reading(f"{DAY} 05:{time}", value)
            for time, value in (("29:59.999999", 9), ("30", -7), ("30:00.000001", 4))
        ],
        reading(f"{NEXT_DAY} 05:30", 1, temp_min=0),
        reading(f"{NEXT_DAY} 11:30", -2, temp_min=-0.000001),
        reading(f"{NEXT_DAY} 17:30:00.000001", 3, extracted=f"{NEXT_DAY} 10:30"),
        *[
            reading(
                f"{DAY} 07:00",
                MAX_DECIMAL,
                city_name="Huge",
                city_id=2,
                lat=-80,
                **extremes,
            )
        ]
        * 3,
        *[
            reading(f"{DAY} 13:00", city_name="Tied", weather_description=description)
            for description in descriptions
        ],
        *[
            reading(f"{DAY} 16:00", city_name="Tied", weather_description=description)
            for description in descriptions[2:4]
        ],
        *[
            reading(f"{DAY} 19:00", city_name="Tied", weather_description=description)
            for description in (None, None, "a")
        ],
        *[
            reading(f"{DAY} 08:00", humidity=value, visibility=-value)
            for value in (80, 81)
        ],
        *[
            reading(f"{DAY} 09:00", wind_speed=0.5, wind_deg=degrees)
            for degrees in (22, 23, 337, 338, 361)
        ],
        *[
            reading(f"{DAY} 12:00", value, city_name="Spiky", city_id=3)
            for value in (0, 0, 0, 0, 10, 11, 11)
        ],
        # Neighbours across the antimeridian and the pole, a city whose coordinates change, and two
        # cities with identical coordinates.
        *[
            reading(
                f"{DAY} 12:00",
                city_id,
                city_name=f"Far {city_id}",
                city_id=city_id,
                lat=lat,
                lon=lon,
                weather_main="Snow",
            )
            for city_id, lat, lon in [
                (10, 0, 179.9),
                (11, 0, -179.9),
                (11, 0.1, -180),
                (12, 0, 179.9),
                (13, 89.9, 0),
                (14, 89.9, 180),
                (15, 90, 45),
                (16, 91, 0),
            ]
        ],
        *[
            reading(f"{DAY} 22:30", weather_main=condition, visibility=200)
            for condition in ("Storm", "Rain", "Fair")
        ],
    ]


def _make_traffic_rows() -> list[dict]:
    travel_times = {"currenttraveltime": 10, "freeflowtraveltime": 20}
    return [
        {"id": road_id(1)},
        observation(2, None),
        observation(3, f"{DAY} 22:30", 49.999999, roadclosure=True, **travel_times),
        observation(
            4,
            f"{DAY} 22:30",
            50,
            roadclosure=False,
            confidence="0.000001",
            **travel_times,
        ),
        observation(
            5, f"{NEXT_DAY} 00:00", 0, roadclosure=True, confidence=MAX_DECIMAL
        ),
        observation(
            6,
            f"{NEXT_DAY} 00:00:00.000001",
            1,
            roadclosure=False,
            confidence=MAX_DECIMAL,
        ),
        observation(7, f"{NEXT_DAY} 01:30", -1.25, confidence=-1, **travel_times),
        observation(
            8,
            f"{NEXT_DAY} 10:30",
            MAX_DECIMAL,
            city="",
            frc="",
            currenttraveltime=MAX_DECIMAL,
        ),
        observation(9, f"{DAY} 12:00", 1, freeflowspeed=0, city=' "A",\r\nville '),
        observation(10, f"{DAY} 12:00", id=road_id(10).upper()),
        observation(11, f"{DAY} 12:00"),
    ]


def _make_vertex_rows() -> list[dict]:
    return [
        {},
        vertex(None),
        vertex(999, 0, -179.95),
        vertex(998, 89.95, 90),
        vertex(997, 99.99999999, 999.99999999),
        *[vertex(number, extracted=None) for number in range(1, 11)],
        vertex(8, "0.00000001", "-0.00000001", extracted="2025-11-02 23:59"),
        vertex(9, None, 21),
        vertex(9, None, 21),
        vertex(11, 5, None),
    ]


def _make_weather_requests() -> list[dict]:
    payloads = [
        make_weather_response(),
        make_weather_response(
            name="12.5",
            id='"+7"',
            main='{"temp": 1.25e1, "temp_min": -0.0000005}',
            dt="0",
        ),
        make_weather_response(
            name='"{\\"a\\": 1}"', weather="[7]", sys='{"country": true}'
        ),
        make_weather_response(name='{"a": 1}'),
        make_weather_response(main='{"humidity": 64.0, "pressure": 2147483648}'),
        make_weather_response(dt="9000000001"),
        make_weather_response(
            wind="[]", weather='{"id": 1}', extra='[[{"deep": [null, 1, "x"]}]]'
        ),
        make_weather_response() + " trailing",
        "[]",
    ]
    return [
        make_request(fetch_id, payload) for fetch_id, payload in enumerate(payloads)
    ]


def _make_traffic_requests() -> list[dict]:
    payloads = [
        make_traffic_response(
            [("0.000000005", "-0.000000005"), (0, 0), (0, 0)], roadClosure="TRUE"
        ),
        make_traffic_response([(1, None), (2, 3)], currentTravelTime="1e1"),
        make_traffic_response([(1, 1000), (100, 1)]),
        make_traffic_response(
            [(1, 179.5), (1, -179.5)], currentSpeed="slow", currentTravelTime=5
        ),
        make_traffic_response([]),
        '{"flowSegmentData": {"coordinates": {"coordinate": [3]}}}',
        '{"flowsegmentdata": {}}',
    ]
    return [
        *[make_request(fetch_id, payload) for fetch_id, payload in enumerate(payloads)],
        make_request(100, make_traffic_response(), city=""),
        make_request(101, make_traffic_response(), city="x" * 256),
    ]


def _make_weather_files() -> dict[str, str]:
    valid_record = make_weather_csv_record(
        city_name='" A,""b""\r\nc"',
        temperature="1E1",
        **{OBSERVED_AT: f"{DAY} 01:00:00-03:30"},
    )
    invalid_timestamp = {EXTRACTED_AT: "2025-02-30 00:00:00+00:00"}
    invalid_record = make_weather_csv_record(
        city_id=" 1", lon="NaN", **invalid_timestamp
    )
    csv_texts = [
        f"header\r\n{valid_record}\r\n{valid_record}",
        f'"a header\nof two lines"\n{make_weather_csv_record()}\n',
        f"header\n{valid_record}\n\n",
        f'header\n{valid_record}\n"never closed,\n{make_weather_csv_record()}\n',
        f"header\n{invalid_record}\n",
        "",
        "\n",
    ]
    return {f"odd/{number}.csv": text for number, text in enumerate(csv_texts)}


def _make_traffic_files() -> dict[str, str]:
    return {
        **make_traffic_file_pair(
            "a_main_traffic_20250301_120000_UTC.csv",
            road_id(20),
            [road_id(20).upper(), "", road_id(3)],
        ),
        **make_traffic_file_pair("b", road_id(21), [road_id(20)]),
        **make_traffic_file_pair("c", road_id(21), []),
        **make_traffic_file_pair("d", road_id(21).upper(), [road_id(21)]),
        **make_traffic_file_pair("e", road_id(10), [road_id(10)]),
        **make_traffic_file_pair("f", "", ["Nobody", "nobody"]),
    }


def write_with_edge_cases(source_dir: str, target_dir: Path) -> None:
    def to_landing_rows(files: dict[str, str]) -> list[dict]:
        return [{"file_path": path, "csv_text": text} for path, text in files.items()]

    edge_cases_by_table = {
        "raw_weather_data": _make_weather_rows(),
        "raw_traffic_data": _make_traffic_rows(),
        "raw_coord_data": _make_vertex_rows(),
        "weather_payloads": _make_weather_requests(),
        "traffic_payloads": _make_traffic_requests(),
        "weather_landing": to_landing_rows(_make_weather_files()),
        "traffic_landing": to_landing_rows(_make_traffic_files()),
        "poll_targets": [
            {"target_id": 1, "feed": "weather", "city": " a+b~*é\U00020bb7&{location}"},
            {"target_id": 2, "feed": "traffic", "city": "Aville", "lat_lon_point": ""},
            {"target_id": 3},
        ],
    }
    for name, rows in edge_cases_by_table.items():
        sample = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            pa.concat_tables([sample, make_arrow_table(rows, sample.schema)]),
            target_dir / f"{name}.parquet",
        )
