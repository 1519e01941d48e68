"""Parse JSON API responses against an explicit schema, then flatten and validate them.

`flatten_weather` and `flatten_traffic` return one row per request. Invalid rows have the first
matching rejection ``reason`` and, where applicable, the offending block or column in ``detail``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, regexp_replace

from citymetrics.functions.fitting import (
    is_cast_failure,
    cast_to_domain,
    unix_seconds,
    unix_to_timestamp,
)
from citymetrics.schemas import (
    EXTRACTED_AT,
    LATITUDE,
    LONGITUDE,
    OBSERVED_AT,
    TIMESTAMP,
    TRAFFIC,
    WEATHER,
    RecordLayout,
)

HTTP_OK = 200

# Leaf fields are read as strings and cast later, to distinguish invalid values from missing ones.
# Text fields are read as variants, so that a JSON object is not silently accepted as a string.
WEATHER_RESPONSE_SCHEMA = """struct<
    name: variant, id: string, dt: string, visibility: string,
    coord: struct<lon: string, lat: string>,
    main: struct<temp: string, feels_like: string, temp_min: string, temp_max: string,
                 pressure: string, humidity: string, sea_level: string, grnd_level: string>,
    weather: array<struct<id: string, main: variant, description: variant, icon: variant>>,
    wind: struct<speed: string, deg: string, gust: string>,
    clouds: struct<all: string>,
    sys: struct<country: variant, sunrise: string, sunset: string>>"""

TRAFFIC_RESPONSE_SCHEMA = """struct<flowSegmentData: struct<
    frc: variant, currentSpeed: string, freeFlowSpeed: string, currentTravelTime: string,
    freeFlowTravelTime: string, confidence: string, roadClosure: string,
    coordinates: struct<coordinate: array<struct<latitude: string, longitude: string>>>>>"""

# Required objects in a weather response, in validation order.
_WEATHER_BLOCKS = ("coord", "main", "wind", "clouds", "sys")

# Maps each staging column to its field path in the parsed response.
_WEATHER_LEAVES = {
    "city_name": "answer.name",
    "city_id": "answer.id",
    "lon": "answer.coord.lon",
    "lat": "answer.coord.lat",
    "temperature": "answer.main.temp",
    "feels_like": "answer.main.feels_like",
    "temp_min": "answer.main.temp_min",
    "temp_max": "answer.main.temp_max",
    "pressure": "answer.main.pressure",
    "humidity": "answer.main.humidity",
    "sea_level": "answer.main.sea_level",
    "grnd_level": "answer.main.grnd_level",
    "weather_id": "get(answer.weather, 0).id",
    "weather_main": "get(answer.weather, 0).main",
    "weather_description": "get(answer.weather, 0).description",
    "weather_icon": "get(answer.weather, 0).icon",
    "wind_speed": "answer.wind.speed",
    "wind_deg": "answer.wind.deg",
    "wind_gust": "answer.wind.gust",
    "clouds_all": "answer.clouds.all",
    "visibility": "answer.visibility",
    "country": "answer.sys.country",
    "sunrise_utc": "answer.sys.sunrise",
    "sunset_utc": "answer.sys.sunset",
    OBSERVED_AT: "answer.dt",
}
_TRAFFIC_LEAVES = {
    "frc": "answer.flowSegmentData.frc",
    "currentspeed": "answer.flowSegmentData.currentSpeed",
    "freeflowspeed": "answer.flowSegmentData.freeFlowSpeed",
    "currenttraveltime": "answer.flowSegmentData.currentTravelTime",
    "freeflowtraveltime": "answer.flowSegmentData.freeFlowTravelTime",
    "confidence": "answer.flowSegmentData.confidence",
    "roadclosure": "answer.flowSegmentData.roadClosure",
}
_POLYLINE = "answer.flowSegmentData.coordinates.coordinate"

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Each pattern captures everything up to the next JSON value of its type, skipping object keys.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"\d-]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
)
_NEXT_STRING_PATTERN = rf'\G((?:[^"]++|{_STRING_PATTERN}\s*+:)*+){_STRING_PATTERN}'


def with_parsed_response(df: DataFrame, json_col: Column, schema: str) -> DataFrame:
    """Parse ``json_col`` as ``schema`` into ``answer``, which is null unless it is one JSON value.

    Duplicate keys are accepted if the plan is built and executed under `session.JSON_SETTINGS`.
    """
    # The parser stops after the first value. To detect trailing content, wrap the text in an array
    # that ends with its checksum: extra content either breaks the array or displaces the checksum.
    wrapped_expr = "try_parse_json(concat('[', json, ',', crc32(json), ']'))"
    response_expr = f"""CASE WHEN try_variant_get(wrapped, '$[1]', 'bigint') = crc32(json)
        THEN try_variant_get(wrapped, '$[0]', '{schema}') END"""
    # ``explode`` blocks predicate pushdown, which would otherwise reparse the JSON for each filter.
    return (
        df.withColumn("json", json_col)
        .withColumn("wrapped", expr(wrapped_expr))
        .withColumn("answer", expr(f"explode(array({response_expr}))"))
        .drop("json", "wrapped")
    )


def payload_skeleton() -> Column:
    """Return the payload with string values emptied and numbers zeroed. Invalid JSON stays so."""
    return regexp_replace(
        regexp_replace("payload", _NEXT_STRING_PATTERN, '$1""'),
        _NEXT_NUMBER_PATTERN,
        "$1 0",
    )


def _with_typed_values(
    requests: DataFrame, schema: str, field_paths: dict[str, str], layout: RecordLayout
) -> DataFrame:
    """Parse the payloads and add each field as a raw ``<column>_text`` and a typed ``<column>``."""
    # Quote numbers to preserve their original text, so that 64.0 is not accepted as the integer 64.
    quoted_payload = regexp_replace("payload", _NEXT_NUMBER_PATTERN, '$1"$2"')

    def build_cast_expr(name: str) -> str:
        text_col = f"{name}_text"
        domain = layout.domains[name]
        if domain.kind == "text":
            is_scalar = (
                f"schema_of_variant({field_paths[name]}) IN ('STRING', 'BOOLEAN')"
            )
            return f"CASE WHEN {is_scalar} THEN {cast_to_domain(text_col, domain)} END"
        return (
            unix_seconds(text_col)
            if domain == TIMESTAMP
            else cast_to_domain(text_col, domain)
        )

    return (
        with_parsed_response(requests, quoted_payload, schema)
        .selectExpr(
            "*",
            *[f"string({path}) AS {name}_text" for name, path in field_paths.items()],
        )
        .selectExpr(
            "*", *[f"{build_cast_expr(name)} AS {name}" for name in field_paths]
        )
    )


def _first_matching_case(conditions: dict[str, str]) -> str:
    """Build a CASE expression that returns the name of the first true condition."""
    branches = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    return f"CASE {branches} END"


def _violation_conditions(field_paths: dict[str, str]) -> dict[str, str]:
    return {name: is_cast_failure(f"{name}_text", name) for name in field_paths}


_RESPONSE_ERROR_CONDITIONS = {
    "request_failed": f"http_status IS DISTINCT FROM {HTTP_OK}",
    "bad_json": "answer IS NULL",
}


def flatten_weather(requests: DataFrame) -> DataFrame:
    """Flatten and validate responses into the 26 weather columns, ``reason`` and ``detail``."""
    missing_block = _first_matching_case(
        {block: f"answer.{block} IS NULL" for block in _WEATHER_BLOCKS}
    )
    invalid_column = _first_matching_case(_violation_conditions(_WEATHER_LEAVES))
    rejection_reason = _first_matching_case(
        {
            **_RESPONSE_ERROR_CONDITIONS,
            "missing_block": "missing_block IS NOT NULL",
            "bad_value": "bad_column IS NOT NULL",
        }
    )
    timestamp_cols = [
        name for name in _WEATHER_LEAVES if WEATHER.domains[name] == TIMESTAMP
    ]
    return (
        _with_typed_values(requests, WEATHER_RESPONSE_SCHEMA, _WEATHER_LEAVES, WEATHER)
        .selectExpr(
            "*", f"{missing_block} AS missing_block", f"{invalid_column} AS bad_column"
        )
        .selectExpr("*", f"{rejection_reason} AS reason")
        .selectExpr(
            "fetch_id",
            "target_id",
            "payload",
            *[
                (
                    f"{unix_to_timestamp(name)} AS {name}"
                    if name in timestamp_cols
                    else name
                )
                for name in WEATHER.columns
            ],
            "reason",
            """CASE reason WHEN 'missing_block' THEN missing_block
                           WHEN 'bad_value' THEN bad_column END AS detail""",
        )
    )


def observation_id() -> Column:
    """Derive a deterministic UUID from the request, stable across task retries and reloads."""
    digest = expr(
        f"md5(concat_ws('/', fetch_id, target_id, unix_micros({EXTRACTED_AT})))"
    )
    # The fixed digits mark it as a name-based (version 3) UUID.
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def parse_segments(requests: DataFrame) -> DataFrame:
    """Add the typed traffic columns and ``vertices`` in polyline order, without validation."""
    vertices_expr = f"""transform({_POLYLINE}, point -> named_struct(
        'latitude', {cast_to_domain("point.latitude", LATITUDE)},
        'longitude', {cast_to_domain("point.longitude", LONGITUDE)}))"""
    segments = _with_typed_values(
        requests, TRAFFIC_RESPONSE_SCHEMA, _TRAFFIC_LEAVES, TRAFFIC
    )
    return segments.withColumn("vertices", expr(vertices_expr))


def flatten_traffic(requests: DataFrame) -> DataFrame:
    """Flatten responses into the ten traffic columns, ``vertices``, ``reason`` and ``detail``."""
    vertex_violations = {
        axis: f"""array_contains(zip_with({_POLYLINE}, vertices,
            (point, vertex) -> {is_cast_failure(f"point.{axis}", f"vertex.{axis}")}), true)"""
        for axis in ("latitude", "longitude")
    }
    invalid_column = _first_matching_case(
        {
            "city": is_cast_failure("label", "city"),
            **_violation_conditions(_TRAFFIC_LEAVES),
            **vertex_violations,
        }
    )
    rejection_reason = _first_matching_case(
        {
            **_RESPONSE_ERROR_CONDITIONS,
            "no_segment": "answer.flowSegmentData IS NULL",
            "no_vertices": "coalesce(array_size(vertices), 0) = 0",
            "bad_value": "bad_column IS NOT NULL",
        }
    )
    return (
        parse_segments(requests.withColumnRenamed("city", "label"))
        .withColumns(
            {
                "id": observation_id(),
                "city": expr(cast_to_domain("label", TRAFFIC.domains["city"])),
            }
        )
        .selectExpr("*", f"{invalid_column} AS bad_column")
        .selectExpr("*", f"{rejection_reason} AS reason")
        .selectExpr(
            "fetch_id",
            "target_id",
            "payload",
            *TRAFFIC.columns,
            "vertices",
            "reason",
            "CASE reason WHEN 'bad_value' THEN bad_column END AS detail",
        )
    )


def explode_vertices(observations: DataFrame) -> DataFrame:
    """Explode ``vertices`` into one row per vertex, with the observation's timestamp and ID."""
    return observations.selectExpr(
        "inline(vertices)", EXTRACTED_AT, "id AS traffic_data_id"
    )
