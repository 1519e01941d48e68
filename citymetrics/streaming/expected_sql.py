"""DuckDB reference queries for the expected final output of each streaming job."""

from citymetrics.plans.facts.expected_sql import (
    TRAFFIC_FACTS_DAILY,
    WEATHER_FACTS_3H,
    WEATHER_FACTS_DAILY_GATED,
)
from citymetrics.plans.ingest.expected_sql import (
    TRAFFIC_REQUESTS,
    WEATHER_HOURLY_INGEST,
    typed_records,
)
from citymetrics.plans.sql_fragments import (
    IS_CONGESTED,
    IS_USABLE,
    bucket,
    truncated_mean_sql,
)
from citymetrics.schemas import EXTRACTED_AT, OBSERVED_AT, TRAFFIC, WEATHER

_VALID_TRAFFIC_SQL = f"""(
    FROM raw_traffic_data
    WHERE city IS NOT NULL AND frc IS NOT NULL AND {EXTRACTED_AT} IS NOT NULL)"""

STREAM_WEATHER_INGEST = f"""
    SELECT file_path, if(refused, 'refused', 'loaded') AS status,
        if(NOT refused, records, 0) AS staged_rows,
        if(NOT refused, total, NULL)::DECIMAL(28,6) AS temperature_sum,
        if(NOT refused, latest, NULL) AS last_observed
    FROM weather_landing LEFT JOIN (
        SELECT file_path, NOT bool_and(is_sound) AS refused, count(*) AS records,
            sum(temperature) AS total,
            max({OBSERVED_AT}) AS latest
        FROM {typed_records("weather_landing", WEATHER)} GROUP BY 1) USING (file_path)
"""

STREAM_WEATHER_ANSWER_INGEST = WEATHER_HOURLY_INGEST

STREAM_TRAFFIC_INGEST = f"""
    SELECT fetch_id, {", ".join(TRAFFIC.columns)}, len(vertices) AS vertex_count
    FROM {TRAFFIC_REQUESTS} WHERE reason IS NULL
"""

STREAM_WEATHER_FACTS_3H = f"SELECT * EXCLUDE (load_timestamp) FROM ({WEATHER_FACTS_3H})"

STREAM_WEATHER_DAILY_GATE = (
    f"SELECT * EXCLUDE (load_timestamp) FROM ({WEATHER_FACTS_DAILY_GATED})"
)

STREAM_TRAFFIC_FACTS = f"SELECT * EXCLUDE (load_timestamp) FROM ({TRAFFIC_FACTS_DAILY})"

STREAM_WEATHER_DEDUP = f"""
    SELECT city_id, {OBSERVED_AT}, count(*) OVER observation AS fetches,
        min({EXTRACTED_AT}) OVER observation AS first_extracted,
        max({EXTRACTED_AT}) OVER observation AS last_extracted,
        temperature, humidity, weather_description
    FROM raw_weather_data WHERE city_id IS NOT NULL AND {OBSERVED_AT} IS NOT NULL
    WINDOW observation AS (PARTITION BY city_id, {OBSERVED_AT})
    QUALIFY row_number() OVER (
        observation ORDER BY {EXTRACTED_AT} DESC NULLS LAST, temperature NULLS LAST,
        humidity NULLS LAST, weather_description NULLS LAST) = 1
"""

STREAM_CURRENT_CONDITIONS = f"""
    SELECT country, city_name, {OBSERVED_AT} AS observed_at, temperature, weather_description,
        max({EXTRACTED_AT}) OVER city AS last_extracted,
        (last_extracted > observed_at + INTERVAL 1 HOUR) IS TRUE AS is_stale
    FROM raw_weather_data WHERE {IS_USABLE}
    WINDOW city AS (PARTITION BY country, city_name)
    QUALIFY row_number() OVER (
        city ORDER BY {OBSERVED_AT} DESC, {EXTRACTED_AT} DESC NULLS LAST, temperature NULLS LAST,
        weather_description NULLS LAST) = 1
"""

STREAM_SPEED_SLIDING = f"""
    SELECT city, frc, {bucket(EXTRACTED_AT, 1)} - to_hours(back) AS window_start,
        count(*) AS observations,
        {truncated_mean_sql("currentspeed", 1)} AS avg_speed, min(currentspeed) AS min_speed,
        sum(roadclosure::INT)::BIGINT AS road_closure_occurances
    FROM {_VALID_TRAFFIC_SQL}, range(3) windows(back) GROUP BY 1, 2, 3
"""

STREAM_BAD_WEATHER_JAM_ALERTS = f"""
    SELECT id, city, road.{EXTRACTED_AT}, currentspeed, roadclosure, {OBSERVED_AT} AS observed_at,
        weather_main
    FROM raw_traffic_data road JOIN raw_weather_data
      ON city = city_name
     AND {OBSERVED_AT} BETWEEN road.{EXTRACTED_AT} - INTERVAL 90 MINUTE AND road.{EXTRACTED_AT}
    WHERE (roadclosure OR {IS_CONGESTED}) AND weather_main IN ('Rain', 'Snow', 'Storm', 'Fog')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {OBSERVED_AT} DESC, weather_main) = 1
"""

STREAM_CONGESTION_SESSIONS = f"""
    WITH marked AS (
        SELECT *, {EXTRACTED_AT} AS time,
            time >= lag(time) OVER (PARTITION BY city, frc ORDER BY time) + INTERVAL 90 MINUTE
                AS after_gap
        FROM {_VALID_TRAFFIC_SQL} WHERE {IS_CONGESTED})
    SELECT city, frc, min(time) AS first_seen, max(time) AS last_seen, count(*) AS observations,
        min(currentspeed) AS min_speed
    FROM (
        SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY city, frc ORDER BY time) AS session
        FROM marked)
    GROUP BY city, frc, session
"""
