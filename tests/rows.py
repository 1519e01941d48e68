"""Builders for small test inputs. All locations, readings and API responses are synthetic."""

import json
import uuid
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citymetrics.functions.times import utc
from citymetrics.schemas import (
    EXTRACTED_AT,
    LANDED_FILE_SCHEMA,
    OBSERVED_AT,
    REQUEST_SCHEMA,
    TRAFFIC,
    VERTICES,
    WEATHER,
)

NOON = "2025-03-01 12:00"


def make_arrow_table(rows: Iterable[dict], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table, casting ISO timestamps and decimals. Missing fields become null."""

    def cast_value(value, field: pa.Field):
        if value is not None and pa.types.is_decimal(field.type):
            return Decimal(str(value))
        return (
            utc(value)
            if isinstance(value, str) and pa.types.is_timestamp(field.type)
            else value
        )

    typed_rows = [
        {field.name: cast_value(row.get(field.name), field) for field in schema}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        make_arrow_table(row_dicts, to_arrow_schema(struct)), struct
    )


def make_weather_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, WEATHER.schema, rows)


def make_traffic_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, TRAFFIC.schema, rows)


def make_vertex_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, VERTICES.schema, rows)


def make_request_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, REQUEST_SCHEMA, rows)


def make_landed_file_df(
    spark: SparkSession, contents_by_path: dict[str, str]
) -> DataFrame:
    return make_df(spark, LANDED_FILE_SCHEMA, contents_by_path.items())


def road_id(number: int) -> str:
    return str(uuid.UUID(int=0xABCDEF << 104 | number))


def reading(
    observed: str | datetime | None = NOON, temperature=None, **overrides
) -> dict:
    """Build a weather row. The ``extracted`` timestamp defaults to the observation time."""
    extracted = overrides.pop("extracted", observed)
    defaults = {
        "country": "XA",
        "city_name": "Aville",
        "city_id": 1,
        "lat": 10,
        "lon": 20,
    }
    return {
        **defaults,
        OBSERVED_AT: observed,
        EXTRACTED_AT: extracted,
        "temperature": temperature,
        **overrides,
    }


def observation(
    number: int, extracted: str | datetime | None = NOON, speed=30, **overrides
) -> dict:
    defaults = {
        "id": road_id(number),
        "city": "Aville",
        "frc": "FRC1",
        "freeflowspeed": 100,
    }
    return {**defaults, EXTRACTED_AT: extracted, "currentspeed": speed, **overrides}


def vertex(
    number: int | None, latitude=10, longitude=20, extracted: str | None = NOON
) -> dict:
    parent_id = None if number is None else road_id(number)
    return {
        "traffic_data_id": parent_id,
        "latitude": latitude,
        "longitude": longitude,
        EXTRACTED_AT: extracted,
    }


def make_request(number: int, payload: str | None, **overrides) -> dict:
    defaults = {
        "fetch_id": number,
        "target_id": 1,
        "city": "Aville",
        "scheduled_utc": NOON,
        "attempt": 1,
    }
    return {
        **defaults,
        "http_status": 200,
        "payload": payload,
        EXTRACTED_AT: NOON,
        **overrides,
    }


def make_weather_response(**fields: str) -> str:
    """Build a weather API response from raw JSON field values. Nested objects default to empty."""
    fields = {
        **dict.fromkeys(["coord", "main", "wind", "clouds", "sys"], "{}"),
        **fields,
    }
    return (
        "{"
        + ", ".join(f'"{name}": {raw_json}' for name, raw_json in fields.items())
        + "}"
    )


def make_traffic_response(points: Iterable[tuple] = ((10, 20),), **overrides) -> str:
    polyline = [
        {"latitude": latitude, "longitude": longitude} for latitude, longitude in points
    ]
    return json.dumps(
        {
            "flowSegmentData": {
                "frc": "FRC1",
                **overrides,
                "coordinates": {"coordinate": polyline},
            }
        }
    )


def make_weather_csv_record(**fields: str) -> str:
    """Build a weather CSV record without a line terminator. Omitted fields are empty."""
    return ",".join(fields.get(column, "") for column in WEATHER.columns)


def make_traffic_file_pair(
    directory: str, traffic_id: str, parent_ids: Iterable[str], speed: str = "30"
) -> dict[str, str]:
    """Build the main and coord CSV files for one fetch, with one vertex per ID in ``parent_ids``."""
    timestamp = f"{NOON}:00+00:00"
    main_csv = (
        f"header\n{traffic_id},Aville,FRC1,{speed},100,60,20,1,False,{timestamp}\n"
    )
    coord_csv = "header\n" + "".join(
        f"10.5,20.5,{timestamp},{parent_id}\n" for parent_id in parent_ids
    )
    return {
        f"{directory}/Aville_main_traffic_20250301_120000_UTC.csv": main_csv,
        f"{directory}/Aville_coord_traffic_20250301_120000_UTC.csv": coord_csv,
    }
