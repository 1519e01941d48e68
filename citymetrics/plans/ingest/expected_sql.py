"""DuckDB SQL that computes the expected results of the ingest queries."""

from citymetrics.plans.sql_fragments import clock, day
from citymetrics.schemas import (
    BIGINT,
    EXTRACTED_AT,
    LATITUDE,
    LONGITUDE,
    OBSERVED_AT,
    TIMESTAMP,
    TRAFFIC,
    VERTICES,
    WEATHER,
    Domain,
    RecordLayout,
)

# The JSON path of each weather column and of each traffic value, in CSV order.
_WEATHER_PATHS = """
    name id coord.lon coord.lat main.temp main.feels_like main.temp_min main.temp_max main.pressure
    main.humidity main.sea_level main.grnd_level weather[0].id weather[0].main
    weather[0].description weather[0].icon wind.speed wind.deg wind.gust clouds.all visibility
    sys.country sys.sunrise sys.sunset dt
""".split()
_TRAFFIC_PATHS = """
    frc currentSpeed freeFlowSpeed currentTravelTime freeFlowTravelTime confidence roadClosure
""".split()

_WEATHER_COLUMNS = ", ".join(WEATHER.columns)
_TRAFFIC_COLUMNS = ", ".join(TRAFFIC.columns)


def cast_or_null(text: str, domain: Domain) -> str:
    """Build SQL that casts a string to the domain's type, yielding null if it is null or invalid."""
    patterns = {
        "text": f"(?s).{{1,{domain.max_length}}}",
        "integer": r"[-+]?[0-9]+",
        "decimal": r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?",
        "boolean": "(?i)true|false",
        "uuid": "(?i)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}",
        "timestamp": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?[-+]\d\d:\d\d",
    }
    sql_type = "timestamptz" if domain == TIMESTAMP else domain.sql_type
    value = (
        f"lower({text})" if domain.kind == "uuid" else f"try_cast({text} AS {sql_type})"
    )
    return f"CASE WHEN regexp_full_match({text}, '{patterns[domain.kind]}') THEN {value} END"


def _json_leaf(document: str, path: str, domain: Domain) -> tuple[str, str]:
    """Build SQL for a JSON leaf's typed value and for the condition that marks it invalid."""
    text = f"nullif(json_extract_string({document}, '$.{path}'), '')"
    is_container = f"json_type({document}, '$.{path}') IN ('OBJECT', 'ARRAY')"
    if domain == TIMESTAMP:
        seconds = cast_or_null(text, BIGINT)
        value = f"CASE WHEN {seconds} BETWEEN 1 AND 9000000000 THEN to_timestamp({seconds}) END"
        return (
            value,
            f"({text} IS NOT NULL AND {value} IS NULL AND {seconds} IS DISTINCT FROM 0)",
        )
    value = cast_or_null(text, domain)
    return value, f"({text} IS NOT NULL AND ({value} IS NULL OR {is_container}))"


def _first_matching_case(conditions: dict[str, str]) -> str:
    branches = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    return f"CASE {branches} END"


def documents(table: str) -> str:
    """Build a subquery that adds ``doc``: the payload if it is a JSON object, otherwise null."""
    return f"""(
        SELECT *, CASE
            WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*{{') THEN payload END AS doc
        FROM {table})"""


_WEATHER_LEAVES = {
    name: _json_leaf("doc", path, WEATHER.domains[name])
    for name, path in zip(WEATHER.columns, _WEATHER_PATHS)
}
_MISSING_BLOCKS = {
    block: f"json_type(doc, '$.{block}') IS DISTINCT FROM 'OBJECT'"
    for block in ("coord", "main", "wind", "clouds", "sys")
}
_WEATHER_REQUESTS = f"""(
    SELECT fetch_id, target_id, {EXTRACTED_AT},
        {", ".join(f"{value} AS {name}" for name, (value, _) in _WEATHER_LEAVES.items())},
        {_first_matching_case(_MISSING_BLOCKS)} AS missing,
        {_first_matching_case({name: is_invalid for name, (_, is_invalid) in _WEATHER_LEAVES.items()})} AS misfit,
        CASE WHEN http_status IS DISTINCT FROM 200 THEN 'request_failed'
             WHEN doc IS NULL THEN 'bad_json'
             WHEN missing IS NOT NULL THEN 'missing_block'
             WHEN misfit IS NOT NULL THEN 'bad_value' END AS reason
    FROM {documents("weather_payloads")})"""

_TRAFFIC_LEAVES = {
    name: _json_leaf("doc", f"flowSegmentData.{path}", TRAFFIC.domains[name])
    for name, path in zip(TRAFFIC.columns[2:], _TRAFFIC_PATHS)
}
_LATITUDE, _BAD_LATITUDE = _json_leaf("point", "latitude", LATITUDE)
_LONGITUDE, _BAD_LONGITUDE = _json_leaf("point", "longitude", LONGITUDE)
_TRAFFIC_VIOLATIONS = {
    "city": "length(city) > 255",
    **{name: is_invalid for name, (_, is_invalid) in _TRAFFIC_LEAVES.items()},
    "latitude": f"list_bool_or([{_BAD_LATITUDE} FOR point IN points])",
    "longitude": f"list_bool_or([{_BAD_LONGITUDE} FOR point IN points])",
}
TRAFFIC_REQUESTS = f"""(
    SELECT fetch_id, target_id, http_status, {EXTRACTED_AT}, city AS label,
        nullif(city, '') AS city,
        concat(digest[1:8], '-', digest[9:12], '-3', digest[14:16], '-8', digest[18:20], '-',
            digest[21:]) AS id,
        {", ".join(f"{value} AS {name}" for name, (value, _) in _TRAFFIC_LEAVES.items())},
        [{{'latitude': {_LATITUDE}, 'longitude': {_LONGITUDE}}} FOR point IN points] AS vertices,
        {_first_matching_case(_TRAFFIC_VIOLATIONS)} AS misfit,
        CASE WHEN http_status IS DISTINCT FROM 200 THEN 'request_failed'
             WHEN doc IS NULL THEN 'bad_json'
             WHEN json_type(doc, '$.flowSegmentData') IS DISTINCT FROM 'OBJECT' THEN 'no_segment'
             WHEN len(points) = 0 THEN 'no_vertices'
             WHEN misfit IS NOT NULL THEN 'bad_value' END AS reason
    FROM (
        SELECT *, json_extract(doc, '$.flowSegmentData.coordinates.coordinate[*]') AS points,
               md5(concat_ws('/', fetch_id, target_id, epoch_us({EXTRACTED_AT}))) AS digest
        FROM {documents("traffic_payloads")}))"""


def csv_records(files: str) -> str:
    """Build a subquery of CSV data records (``record_no``, ``fields``) by counting delimiters."""
    return f"""(
        WITH tokens AS (
            SELECT file_path, unnest(parts) AS token, generate_subscripts(parts, 1) AS position
            FROM (SELECT file_path,
                regexp_extract_all(csv_text, '"([^"]|"")*"?|[^",\\r\\n]+|\\r\\n|[,\\r\\n]') AS parts
                  FROM {files})),
        marked AS (
            SELECT *, token IN (chr(10), chr(13) || chr(10)) AS ends_record,
                sum(ends_record::INT) OVER so_far - ends_record::INT AS record_no,
                sum((token = ',')::INT) OVER so_far AS commas
            FROM tokens WINDOW so_far AS (PARTITION BY file_path ORDER BY position)),
        split AS (
            SELECT file_path, record_no, commas, bool_or(token = ',') AS after_comma,
                nullif(string_agg(CASE
                WHEN ends_record OR token = ',' THEN ''
                WHEN token[1] = '"'
                    THEN replace(regexp_extract(token, '"(([^"]|"")*)', 1), '""', '"')
                ELSE token END, '' ORDER BY position), '') AS field
            FROM marked WHERE record_no > 0 GROUP BY ALL)
        SELECT file_path, record_no::INT AS record_no,
            if(first(after_comma ORDER BY commas), [NULL], [])
                || list(field ORDER BY commas) AS fields
        FROM split GROUP BY ALL)"""


def traffic_files(layout: RecordLayout) -> str:
    suffix_pattern = f"_{layout.file_kind}(_[0-9]{{8}}_[0-9]{{6}}_UTC[.]csv)$"
    return f"""(
        SELECT *, regexp_replace(file_path, '{suffix_pattern}', '\\1') AS pair
        FROM traffic_landing WHERE regexp_matches(file_path, '{suffix_pattern}'))"""


def typed_records(files: str, layout: RecordLayout) -> str:
    """Build a subquery of CSV data records with typed values and an ``is_sound`` validity flag."""
    columns = list(enumerate(layout.domains.items(), start=1))
    values = ", ".join(
        f"{cast_or_null(f'fields[{n}]', domain)} AS {name}"
        for n, (name, domain) in columns
    )
    checks = " AND ".join(
        f"(fields[{n}] IS NULL OR {name} IS NOT NULL)" for n, (name, _) in columns
    )
    return f"""(
        SELECT *, len(fields) = {len(columns)} AND {checks} AS is_sound
        FROM (SELECT *, {values} FROM {csv_records(files)}))"""


def _landing_label(city: str, kind: str) -> str:
    timestamp = f"strftime({clock(EXTRACTED_AT)}, '%Y%m%d_%H%M%S')"
    return f"nullif({city}, '') || '_{kind}_' || {timestamp} || '_UTC.csv'"


def _csv_roundtrip_columns(layout: RecordLayout) -> str:
    return ", ".join(
        f"nullif({name}, '') AS {name}" if domain.sql_type == "string" else name
        for name, domain in layout.domains.items()
    )


POLL_REQUEST_URLS = """
    WITH located AS (
        SELECT *,
            CASE feed WHEN 'weather' THEN city WHEN 'traffic' THEN lat_lon_point END AS location,
            replace(replace(replace(
                url_encode(nullif(location, '')), '%20', '+'), '%2A', '*'), '~', '%7E') AS encoded
        FROM poll_targets)
    SELECT target_id, feed,
        CASE feed
            WHEN 'weather' THEN 'https://weather.invalid/current?q=' || encoded || '&units=metric'
            WHEN 'traffic' THEN 'https://traffic.invalid/flow/absolute/10/json?point=' || encoded
                || '&unit=kmph&thickness=10&openLr=false' END AS url,
        CASE WHEN feed IS NULL OR feed NOT IN ('weather', 'traffic') THEN 'unknown_feed'
             WHEN encoded IS NULL THEN 'no_location' END AS problem
    FROM located
"""

WEATHER_HOURLY_INGEST = (
    f"SELECT {_WEATHER_COLUMNS} FROM {_WEATHER_REQUESTS} WHERE reason IS NULL"
)

TRAFFIC_HOURLY_INGEST = f"""
    SELECT fetch_id, {_TRAFFIC_COLUMNS}, unnest(vertices, recursive := true)
    FROM {TRAFFIC_REQUESTS} WHERE reason IS NULL
"""

WEATHER_PAYLOAD_REJECTS = f"""
    SELECT fetch_id, target_id, reason,
        CASE reason WHEN 'missing_block' THEN missing WHEN 'bad_value' THEN misfit END AS detail
    FROM {_WEATHER_REQUESTS} WHERE reason IS NOT NULL
"""

TRAFFIC_PAYLOAD_REJECTS = f"""
    SELECT fetch_id, target_id, reason, CASE reason WHEN 'bad_value' THEN misfit END AS detail
    FROM {TRAFFIC_REQUESTS} WHERE reason IS NOT NULL
"""

WEATHER_LANDING_LOAD = f"""
    SELECT file_path, {_WEATHER_COLUMNS} FROM {typed_records("weather_landing", WEATHER)}
    QUALIFY bool_and(is_sound) OVER (PARTITION BY file_path)
"""

TRAFFIC_LANDING_LOAD = f"""
    WITH stored AS (SELECT lower(id) AS id FROM raw_traffic_data),
    main_files AS {traffic_files(TRAFFIC)},
    coord_files AS {traffic_files(VERTICES)},
    mains AS (
        SELECT * FROM {typed_records("main_files", TRAFFIC)} JOIN main_files USING (file_path)
        QUALIFY count(*) OVER (PARTITION BY file_path) = 1),
    coords AS (
        SELECT *, traffic_data_id IN (FROM stored) AS has_stored_parent
        FROM {typed_records("coord_files", VERTICES)} JOIN coord_files USING (file_path))
    SELECT file_path, {_TRAFFIC_COLUMNS},
        (SELECT count(*) FROM coords WHERE coords.pair = mains.pair) AS vertex_count
    FROM mains
    WHERE is_sound AND id IS NOT NULL AND id NOT IN (FROM stored)
      AND pair IN (SELECT pair FROM coord_files)
      AND NOT EXISTS (
        FROM coords WHERE coords.pair = mains.pair
         AND (NOT coords.is_sound OR (traffic_data_id != mains.id AND NOT has_stored_parent)))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_path) = 1
"""

TRAFFIC_LOAD_RESTART = f"""
    WITH counted AS (
        SELECT {day(EXTRACTED_AT)} AS extraction_date, count(*) AS observations,
            sum((SELECT count(*) FROM raw_coord_data
                WHERE traffic_data_id = id))::BIGINT AS vertices
        FROM raw_traffic_data GROUP BY 1)
    SELECT 'stopped' AS phase, * FROM counted WHERE extraction_date < DATE '2025-10-27'
    UNION ALL SELECT 'resumed', * FROM counted
"""

WEATHER_CSV_EXPORT = f"""
    SELECT {_landing_label("city_name", "weather")} AS landing_label, {_csv_roundtrip_columns(WEATHER)}
    FROM raw_weather_data
"""

TRAFFIC_CSV_EXPORT = f"""
    SELECT {_csv_roundtrip_columns(TRAFFIC)},
        {_landing_label("city", "main_traffic")} AS main_label,
        {_landing_label("city", "coord_traffic")} AS coord_label,
        coalesce(vertex_count, 0) AS vertex_count, latitude_sum, longitude_sum
    FROM raw_traffic_data LEFT JOIN (
        SELECT traffic_data_id, count(*) AS vertex_count,
            sum(latitude)::DECIMAL(21,8) AS latitude_sum,
            sum(longitude)::DECIMAL(21,8) AS longitude_sum
        FROM raw_coord_data GROUP BY 1) ON traffic_data_id = id
"""

STAGING_DATABASE_ROUNDTRIP = f"SELECT {_WEATHER_COLUMNS} FROM raw_weather_data"

STAGING_COMPACTION = f"""
    SELECT phase, {day(OBSERVED_AT)} AS observation_date,
        if(phase = 'compacted' AND observation_date < DATE '2025-11-02', 1,
            count(DISTINCT [epoch_us({EXTRACTED_AT}) // 3600000000])) AS pieces,
        count(*) AS row_count, sum(temperature)::DECIMAL(28, 6) AS temperature_sum,
        max({EXTRACTED_AT}) AS last_extracted
    FROM (SELECT *, unnest(['stopped', 'compacted']) AS phase FROM raw_weather_data) GROUP BY 1, 2
"""

TRAFFIC_DATABASE_LOAD = f"""
    SELECT observations.*, traffic_data_id, latitude, longitude,
        vertices.{EXTRACTED_AT} AS vertex_timestamp_utc
    FROM raw_traffic_data observations FULL JOIN raw_coord_data vertices ON id = traffic_data_id
    WHERE id IS NOT NULL OR traffic_data_id IS NULL
"""
