"""DuckDB reference queries that give the expected results of the data quality checks."""

from citymetrics.plans.ingest.expected_sql import (
    csv_records,
    documents,
    cast_or_null,
    traffic_files,
)
from citymetrics.plans.sql_fragments import (
    HAS_CITY,
    IS_USABLE,
    bucket,
    clock,
    truncated_mean_sql,
    day,
    distance_km,
    percentile,
)
from citymetrics.schemas import (
    EXTRACTED_AT,
    OBSERVED_AT,
    TRAFFIC,
    VERTICES,
    WEATHER,
    RecordLayout,
)


def _domain_violations_sql(feed: str, files: str, layout: RecordLayout) -> str:
    checks = ", ".join(
        f"""{{'column_name': '{name}', 'bad_text': fields[{n}],
             'reason': '{"too_long" if domain.kind == "text" else f"bad_{domain.kind}"}',
             'fits': fields[{n}] IS NULL OR {cast_or_null(f"fields[{n}]", domain)} IS NOT NULL}}"""
        for n, (name, domain) in enumerate(layout.domains.items(), start=1)
    )
    field_count_error = (
        "{'column_name': '*', 'bad_text': NULL, 'reason': 'field_count', 'fits': false}"
    )
    return f"""
        SELECT * EXCLUDE (fits) FROM (
            SELECT '{feed}' AS feed, file_path, record_no,
                unnest(if(len(fields) = {len(layout.columns)}, [{checks}], [{field_count_error}]),
                    recursive := true)
            FROM {csv_records(files)})
        WHERE NOT fits
    """


LANDING_DOMAIN_VIOLATIONS = f"""
    {_domain_violations_sql("weather", "weather_landing", WEATHER)}
    UNION ALL {_domain_violations_sql("traffic", traffic_files(TRAFFIC), TRAFFIC)}
    UNION ALL {_domain_violations_sql("traffic", traffic_files(VERTICES), VERTICES)}
"""

_LANDED_IDS = f"""(
    SELECT file_path, record_no, lower(fields[1]) AS id
    FROM {csv_records(traffic_files(TRAFFIC))})"""

TRAFFIC_KEY_VIOLATIONS = f"""
    SELECT file_path, record_no, id,
        CASE WHEN id IS NULL THEN 'null_key'
             WHEN id IN (SELECT lower(id) FROM raw_traffic_data) THEN 'already_stored'
             WHEN copies > 1 THEN 'repeated' END AS violation,
        nullif(copies, 0) AS landed_copies
    FROM (SELECT *, count(id) OVER (PARTITION BY id) AS copies FROM {_LANDED_IDS})
    WHERE violation IS NOT NULL
"""

ORPHAN_VERTICES = f"""
    SELECT file_path, lower(fields[4]) AS traffic_data_id, count(*) AS vertices
    FROM {csv_records(traffic_files(VERTICES))}
    WHERE len(fields) = 4 AND fields[4] IS NOT NULL AND lower(fields[4]) NOT IN (
        SELECT lower(id) FROM raw_traffic_data
        UNION SELECT id FROM {_LANDED_IDS} WHERE id IS NOT NULL)
    GROUP BY ALL
"""

POLL_RUN_OUTCOMES = f"""
    SELECT target_id, feed, poll_targets.city, count(fetch_id) AS requests,
        count(DISTINCT scheduled_utc) AS runs,
        count(DISTINCT scheduled_utc) FILTER (http_status = 200 AND attempt = 1) AS first_try_runs,
        count(DISTINCT scheduled_utc) FILTER (http_status = 200) - first_try_runs AS recovered_runs,
        runs - first_try_runs - recovered_runs AS failed_runs,
        max({EXTRACTED_AT}) FILTER (http_status = 200) AS last_success
    FROM poll_targets
    LEFT JOIN (FROM weather_payloads UNION ALL BY NAME FROM traffic_payloads) USING (target_id)
    GROUP BY 1, 2, 3
"""

PAYLOAD_SCHEMA_DRIFT = f"""
    WITH RECURSIVE nodes AS (
        SELECT feed, fetch_id, {EXTRACTED_AT}, '' AS path, doc::JSON AS node FROM (
            SELECT 'weather' AS feed, * FROM {documents("weather_payloads")}
            UNION ALL BY NAME SELECT 'traffic' AS feed, * FROM {documents("traffic_payloads")})
        WHERE http_status = 200 AND doc IS NOT NULL
        UNION ALL
        SELECT feed, fetch_id, {EXTRACTED_AT},
            path || coalesce('.' || unnest(json_keys(node)), '[]'),
            unnest(json_extract(node, '$.*') || json_extract(node, '$[*]'))
        FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY'))
    SELECT feed, path[2:] AS json_path,
        CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
             WHEN json_type(node) = 'VARCHAR' THEN 'string'
             ELSE coalesce(lower(json_type(node)), 'null') END AS json_type,
        count(DISTINCT fetch_id) AS requests,
        min({EXTRACTED_AT}) AS first_seen, max({EXTRACTED_AT}) AS last_seen
    FROM nodes WHERE path != '' GROUP BY 1, 2, 3
"""

STAGING_ROW_ACCOUNTING = f"""
    SELECT source_table, {day("time")} AS extraction_date, status, count(*) AS row_count FROM (
        SELECT 'raw_weather_data' AS source_table, {EXTRACTED_AT} AS time,
            CASE WHEN {OBSERVED_AT} IS NULL THEN 'no_time' WHEN NOT ({HAS_CITY}) THEN 'no_key'
                 ELSE 'usable' END AS status
        FROM raw_weather_data
        UNION ALL
        SELECT 'raw_traffic_data', {EXTRACTED_AT},
            CASE WHEN {EXTRACTED_AT} IS NULL THEN 'no_time'
                 WHEN city IS NULL OR frc IS NULL THEN 'no_key'
                 WHEN NOT EXISTS (FROM raw_coord_data WHERE traffic_data_id = id) THEN 'no_vertices'
                 WHEN (SELECT count(latitude) * count(longitude) FROM raw_coord_data
                       WHERE traffic_data_id = id) = 0 THEN 'no_position'
                 ELSE 'usable' END
        FROM raw_traffic_data
        UNION ALL
        SELECT 'raw_coord_data', vertex.{EXTRACTED_AT},
            CASE WHEN traffic_data_id IS NULL THEN 'no_parent' WHEN id IS NULL THEN 'orphan'
                 WHEN vertex.{EXTRACTED_AT} IS DISTINCT FROM parent.{EXTRACTED_AT}
                     THEN 'time_mismatch'
                 ELSE 'usable' END
        FROM raw_coord_data vertex LEFT JOIN raw_traffic_data parent ON traffic_data_id = id)
    GROUP BY ALL
"""

LATE_ROW_FACT_DRIFT = f"""
    SELECT *, CASE WHEN on_time_rows = 0 THEN 'missing'
                   WHEN scheduled_avg_temp IS DISTINCT FROM full_avg_temp THEN 'changed'
                   ELSE 'same' END AS effect
    FROM (
        SELECT country, city_name, {bucket(OBSERVED_AT, 3)} AS record_date,
            count(*) FILTER (late IS NOT TRUE) AS on_time_rows, count(*) FILTER (late) AS late_rows,
            {truncated_mean_sql("if(late, NULL, temperature)", 1)} AS scheduled_avg_temp,
            {truncated_mean_sql("temperature", 1)} AS full_avg_temp
        FROM (SELECT *, {EXTRACTED_AT} >= {bucket(OBSERVED_AT, 24)} + INTERVAL 24 HOUR AS late
              FROM raw_weather_data WHERE {IS_USABLE})
        GROUP BY 1, 2, 3)
    WHERE late_rows > 0
"""

WEATHER_POLL_GAPS = f"""
    SELECT country, city_name, previous + INTERVAL 1 HOUR AS gap_start, covered AS gap_end,
        (epoch_us(covered) - epoch_us(previous)) // 3600000000 - 1 AS missing_hours
    FROM (
        SELECT country, city_name, {bucket(EXTRACTED_AT, 1)} AS covered,
            lag(covered) OVER (PARTITION BY country, city_name ORDER BY covered) AS previous
        FROM raw_weather_data WHERE {HAS_CITY} AND {EXTRACTED_AT} IS NOT NULL)
    WHERE missing_hours > 0
"""

OBSERVATION_LAG_PROFILE = f"""
    SELECT country, {day(EXTRACTED_AT)} AS extraction_date, count(*) AS row_count,
        {percentile("lag", 50)} AS median_lag, {percentile("lag", 99)} AS p99_lag,
        max(lag) AS max_lag,
        count(*) FILTER ({day(OBSERVED_AT)} < {day(EXTRACTED_AT)}) AS earlier_day_rows,
        count(*) FILTER (lag < 0) AS ahead_rows
    FROM (SELECT *, date_diff('second', date_trunc('second', {clock(OBSERVED_AT)}),
                              date_trunc('second', {clock(EXTRACTED_AT)})) AS lag
          FROM raw_weather_data)
    WHERE lag IS NOT NULL GROUP BY 1, 2
"""

CITY_NAME_HISTORY = f"""
    WITH names AS (
        SELECT DISTINCT ON (city_id, time) city_id, {OBSERVED_AT} AS time, country, city_name
        FROM raw_weather_data WHERE {IS_USABLE} AND city_id IS NOT NULL ORDER BY ALL),
    marked AS (
        SELECT *, [country, city_name] IS DISTINCT FROM
            lag([country, city_name]) OVER (PARTITION BY city_id ORDER BY time) AS renamed
        FROM names),
    versions AS (
        SELECT *, (sum(renamed::INT) OVER (PARTITION BY city_id ORDER BY time))::INT AS version_no
        FROM marked)
    SELECT city_id, version_no, country, city_name, min(time) AS valid_from,
        lead(min(time)) OVER (PARTITION BY city_id ORDER BY version_no) AS valid_to,
        count(*) AS observation_times
    FROM versions GROUP BY 1, 2, 3, 4
"""

TEMPERATURE_SPIKES = f"""
    WITH readings AS (
        SELECT country, city_name, {OBSERVED_AT}, temperature, {day(OBSERVED_AT)} AS date
        FROM raw_weather_data WHERE {IS_USABLE} AND temperature IS NOT NULL),
    deviations AS (
        SELECT *, temperature::DECIMAL(19,6) - median_temp AS deviation FROM readings NATURAL JOIN (
            SELECT country, city_name, date, {percentile("temperature", 50)} AS median_temp
            FROM readings GROUP BY 1, 2, 3 HAVING count(*) >= 6))
    SELECT country, city_name, {OBSERVED_AT}, temperature, median_temp,
        deviation::DECIMAL(19,6) AS deviation, spread::DECIMAL(19,6) AS median_deviation
    FROM deviations NATURAL JOIN (
        SELECT country, city_name, date, {percentile("abs(deviation)", 50)} AS spread
        FROM deviations GROUP BY 1, 2, 3)
    WHERE abs(deviation) > 10 AND abs(deviation) > 5 * spread
"""

NEIGHBOUR_TEMPERATURE_CHECK = f"""
    WITH days AS (
        SELECT city_id, lat, lon, {day(OBSERVED_AT)} AS record_date,
            {truncated_mean_sql("temperature", 1)} AS avg_temp
        FROM raw_weather_data
        WHERE city_id IS NOT NULL AND record_date IS NOT NULL AND temperature IS NOT NULL
          AND abs(lat) <= 90 AND abs(lon) <= 180
        GROUP BY 1, 2, 3, 4)
    SELECT own.*, count(other.city_id) AS neighbours,
        {percentile("other.avg_temp", 50)} AS neighbour_median,
        (own.avg_temp - neighbour_median)::DECIMAL(19,1) AS deviation
    FROM days own LEFT JOIN days other
      ON own.record_date = other.record_date AND own.city_id != other.city_id
     AND {distance_km("own.lat", "own.lon", "other.lat", "other.lon")} <= 50
    GROUP BY 1, 2, 3, 4, 5
"""
