"""Expected results of the rollup queries, expressed in DuckDB SQL."""

from citymetrics.plans.ingest.expected_sql import (
    TRAFFIC_REQUESTS,
    WEATHER_HOURLY_INGEST,
)
from citymetrics.plans.sql_fragments import (
    DAYLIGHT_PHASE,
    IS_USABLE,
    SEGMENT_KEY,
    bucket,
    clock,
    truncated_mean_sql,
    day,
    rounded_mean_sql,
    positions,
    segments,
    winner,
)
from citymetrics.schemas import EXTRACTED_AT, OBSERVED_AT

_RUN_TIME = "TIMESTAMPTZ '2025-11-05 00:00:00+00'"
_EARLIER_RUN_TIME = "TIMESTAMPTZ '2025-10-27 10:30:00+00'"
_LAST_SCHEDULED_RUN_TIME = "TIMESTAMPTZ '2025-11-02 00:00:00+00'"
_KEY = "country, city_name, record_date"


def _rows_known_at(cutoff: str) -> str:
    return f"(FROM raw_weather_data WHERE {EXTRACTED_AT} < {cutoff})"


def _rows_new_since(cutoff: str) -> str:
    return f"(FROM raw_weather_data WHERE ({EXTRACTED_AT} < {cutoff}) IS NOT TRUE)"


def _three_hour_facts(source: str, run_time: str = _RUN_TIME) -> str:
    return f"""(
        WITH bucketed AS (
            SELECT *, {bucket(OBSERVED_AT, 3)} AS record_date FROM {source} WHERE {IS_USABLE}),
        winners AS ({winner("bucketed", _KEY, "weather_description")})
        SELECT {_KEY}, {truncated_mean_sql("temperature", 1)} AS avg_temp,
            {truncated_mean_sql("humidity", 1)} AS avg_humidity,
            min(winners.weather_description) AS maj_weather_description,
            {truncated_mean_sql("wind_speed", 2)} AS avg_wind_speed,
            {truncated_mean_sql("visibility", 1)} AS avg_visibility,
            {run_time} AS load_timestamp, {DAYLIGHT_PHASE} AS is_dark
        FROM bucketed JOIN winners USING ({_KEY}) GROUP BY {_KEY})"""


def _daily_facts(source: str, run_time: str = _RUN_TIME) -> str:
    return f"""(
        SELECT country, city_name, {day(OBSERVED_AT)} AS record_date,
            {truncated_mean_sql("temperature", 1)} AS avg_temp,
            min(temp_min) AS min_temp, max(temp_max) AS max_temp,
            {rounded_mean_sql("humidity", 0)}::INT AS avg_humidity,
            {truncated_mean_sql("wind_speed", 2)} AS avg_wind_speed,
            {rounded_mean_sql("visibility", 0)}::INT AS avg_visibility, {run_time} AS load_timestamp
        FROM {source} WHERE {IS_USABLE} GROUP BY 1, 2, 3)"""


def _upsert_sql(existing: str, updates: str, key: str) -> str:
    return f"""
        FROM (FROM {existing} UNION ALL FROM {updates})
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY load_timestamp DESC) = 1
    """


_TRAFFIC_MEASURES = f"""
    {truncated_mean_sql("currentspeed", 1)} AS avg_speed, {truncated_mean_sql("freeflowspeed", 1)} AS avg_freeflowspeed,
    {truncated_mean_sql("currenttraveltime", 1)} AS avg_traveltime,
    {rounded_mean_sql("confidence", 10)} AS avg_confidence,
    sum(roadclosure::INT)::BIGINT AS road_closure_occurances
"""


def _segment_facts(source: str, bucket_hours: int, run_time: str = _RUN_TIME) -> str:
    return f"""(
        SELECT city, frc, {_TRAFFIC_MEASURES}, rough_latitude, rough_longitude,
            {run_time} AS load_timestamp, {bucket(EXTRACTED_AT, bucket_hours)} AS record_date
        FROM {source} GROUP BY {SEGMENT_KEY}, record_date)"""


WEATHER_FACTS_3H = f"FROM {_three_hour_facts('raw_weather_data')}"

WEATHER_FACTS_DAILY = f"FROM {_daily_facts('raw_weather_data')}"

WEATHER_FACTS_DAILY_GATED = f"""
    {WEATHER_FACTS_DAILY} SEMI JOIN (
        SELECT country, city_name, {day(EXTRACTED_AT)} AS record_date
        FROM raw_weather_data WHERE hour({clock(EXTRACTED_AT)}) = 23) USING ({_KEY})
"""

WEATHER_DAYS_HELD_BACK = f"""
    SELECT {_KEY} FROM ({WEATHER_FACTS_DAILY})
    EXCEPT SELECT {_KEY} FROM ({WEATHER_FACTS_DAILY_GATED})
"""

WEATHER_3H_UPSERT = _upsert_sql(
    _three_hour_facts(_rows_known_at(_EARLIER_RUN_TIME), _EARLIER_RUN_TIME),
    f"""({WEATHER_FACTS_3H} SEMI JOIN (
        SELECT *, {bucket(OBSERVED_AT, 3)} AS record_date FROM {_rows_new_since(_EARLIER_RUN_TIME)})
            USING ({_KEY}))""",
    _KEY,
)

WEATHER_DAILY_UPSERT = _upsert_sql(
    _daily_facts(_rows_known_at(_EARLIER_RUN_TIME), _EARLIER_RUN_TIME),
    f"({WEATHER_FACTS_DAILY} WHERE record_date >= DATE '2025-10-27')",
    _KEY,
)

_THREE_HOUR_FACTS_OF_TWO_RUNS = _upsert_sql(
    _three_hour_facts(_rows_known_at(_EARLIER_RUN_TIME), _EARLIER_RUN_TIME),
    f"({WEATHER_FACTS_3H} WHERE record_date >= TIMESTAMPTZ '2025-10-27 00:00:00+00')",
    _KEY,
)

WEATHER_DATABASE_ROLLUP = f"""
    SELECT grain, {_KEY}, avg_temp, min_temp, max_temp, avg_humidity, maj_weather_description,
        avg_wind_speed, avg_visibility, is_dark, load_timestamp
    FROM (
        SELECT '3h' AS grain, * FROM ({_THREE_HOUR_FACTS_OF_TWO_RUNS})
        UNION ALL BY NAME
        SELECT 'day' AS grain, * REPLACE (record_date::TIMESTAMP AT TIME ZONE 'UTC' AS record_date)
        FROM ({WEATHER_DAILY_UPSERT}))
"""

REFRESH_LATE_DAYS = _upsert_sql(
    _three_hour_facts(
        _rows_known_at(_LAST_SCHEDULED_RUN_TIME), _LAST_SCHEDULED_RUN_TIME
    ),
    f"""({WEATHER_FACTS_3H} WHERE {day("record_date")} IN (
        SELECT {day(OBSERVED_AT)} FROM {_rows_new_since(_LAST_SCHEDULED_RUN_TIME)}))""",
    _KEY,
)

WEATHER_BACKFILL_RESUME = f"""
    SELECT {day(OBSERVED_AT)} AS record_date, if(record_date < DATE '2025-10-27', 1, 2) AS run_no,
        count(*) AS source_rows,
        count(DISTINCT (country, city_name, {bucket(OBSERVED_AT, 3)})) AS facts_3h,
        count(DISTINCT (country, city_name)) AS facts_daily
    FROM raw_weather_data WHERE {IS_USABLE} GROUP BY 1
"""

WEATHER_PAYLOADS_TO_FACTS = f"""
    WITH staged AS (FROM raw_weather_data UNION ALL BY NAME {WEATHER_HOURLY_INGEST})
    SELECT * EXCLUDE (load_timestamp) FROM {_three_hour_facts("staged")}
"""

SEGMENT_CENTROID = f"FROM {positions()}"

TRAFFIC_FACTS_DAILY = f"FROM {_segment_facts(segments(), 24)}"

TRAFFIC_FACTS_VERTEX_WEIGHTED = f"""
    SELECT city, frc, {_TRAFFIC_MEASURES},
        {truncated_mean_sql("latitude", 3)} AS rough_latitude, {truncated_mean_sql("longitude", 3)} AS rough_longitude,
        {_RUN_TIME} AS load_timestamp, {bucket(f"observation.{EXTRACTED_AT}", 24)} AS record_date
    FROM raw_traffic_data observation JOIN raw_coord_data ON id = traffic_data_id
    WHERE city IS NOT NULL AND frc IS NOT NULL AND record_date IS NOT NULL
    GROUP BY city, frc, record_date
"""

_LAST_WRITE_TIME = (
    f"if(max({EXTRACTED_AT}) < {_EARLIER_RUN_TIME}, {_EARLIER_RUN_TIME}, {_RUN_TIME})"
)
TRAFFIC_3H_UPSERT = f"FROM {_segment_facts(segments(), 3, _LAST_WRITE_TIME)}"

TRAFFIC_FACTS_SNAPSHOTS = f"""
    SELECT city, frc, {_TRAFFIC_MEASURES}, rough_latitude, rough_longitude,
        {bucket(EXTRACTED_AT, 24)} + to_hours(hours) AS load_timestamp
    FROM {segments()}, generate_series(3, 24, 3) runs(hours)
    WHERE {EXTRACTED_AT} < load_timestamp GROUP BY {SEGMENT_KEY}, load_timestamp
"""

TRAFFIC_PAYLOADS_TO_FACTS = f"""
    WITH accepted AS (FROM {TRAFFIC_REQUESTS} WHERE reason IS NULL),
    observations AS (FROM raw_traffic_data UNION ALL BY NAME FROM accepted),
    points AS (
        FROM raw_coord_data UNION ALL BY NAME
        SELECT id AS traffic_data_id, unnest(vertices, recursive := true) FROM accepted)
    SELECT * EXCLUDE (load_timestamp) FROM {_segment_facts(segments("observations", "points"), 24)}
"""
