"""Reference DuckDB SQL for the expected results of the reports with exact output."""

from citymetrics.plans.sql_fragments import (
    DAYLIGHT_PHASE,
    HAS_CITY,
    IS_CONGESTED,
    IS_USABLE,
    SEGMENT_KEY,
    SPEED_RATIO,
    bucket,
    clock,
    truncated_divide,
    truncated_mean_sql,
    day,
    distance_km,
    percentile,
    positions,
    segments,
    winner,
)
from citymetrics.schemas import EXTRACTED_AT, OBSERVED_AT

_READINGS = f"(FROM raw_weather_data WHERE {IS_USABLE} AND temperature IS NOT NULL)"
_WEATHER_BUCKETS = f"""(
    SELECT *, city_name AS city, {bucket(OBSERVED_AT, 3)} AS record_date
    FROM raw_weather_data WHERE city IS NOT NULL AND record_date IS NOT NULL)"""
_TRAFFIC_BUCKETS = f"""(
    SELECT *, {bucket(EXTRACTED_AT, 3)} AS record_date
    FROM raw_traffic_data WHERE city IS NOT NULL AND record_date IS NOT NULL)"""

WEATHER_DASHBOARD_SERIES = f"""
    SELECT country, city_name, row_number() OVER (
            PARTITION BY country, city_name
            ORDER BY {OBSERVED_AT} NULLS LAST, temperature NULLS LAST) AS point_no,
        {OBSERVED_AT}, temperature
    FROM raw_weather_data
"""

TRAFFIC_DASHBOARD_SERIES = f"""
    SELECT id, city,
        row_number() OVER (PARTITION BY city ORDER BY {EXTRACTED_AT} NULLS LAST, id) AS point_no,
        {EXTRACTED_AT}, currentspeed
    FROM raw_traffic_data
"""

DASHBOARD_SERIES_DOWNSAMPLE = f"""
    SELECT series, country, city, {bucket("time", 6)} AS period_start, count(*) AS points,
        first(value ORDER BY time, value) AS open_value, min(value) AS low_value,
        max(value) AS high_value, last(value ORDER BY time, value) AS close_value
    FROM (
        SELECT 'temperature', country, city_name, {OBSERVED_AT}, temperature FROM raw_weather_data
        UNION ALL SELECT 'speed', NULL, city, {EXTRACTED_AT}, currentspeed FROM raw_traffic_data
    ) samples(series, country, city, time, value)
    WHERE time IS NOT NULL AND value IS NOT NULL GROUP BY ALL
"""

DESCRIPTION_FREQUENCY = f"""
    SELECT *, rank() OVER (
        PARTITION BY country, city_name, record_date
        ORDER BY desc_count DESC, weather_description NULLS LAST) = 1 AS is_majority
    FROM (
        SELECT country, city_name, {bucket(OBSERVED_AT, 3)} AS record_date, {OBSERVED_AT},
            weather_description,
            count(*) OVER (
                PARTITION BY country, city_name, record_date, weather_description) AS desc_count
        FROM raw_weather_data WHERE {OBSERVED_AT} IS NOT NULL)
"""

MAJORITY_DESCRIPTION = f"""
    SELECT DISTINCT country, city_name, record_date, weather_description AS maj_weather_description
    FROM ({DESCRIPTION_FREQUENCY}) WHERE is_majority AND {HAS_CITY}
"""

CONDITION_TRANSITIONS = f"""
    WITH buckets AS (FROM ({MAJORITY_DESCRIPTION}) WHERE maj_weather_description IS NOT NULL)
    SELECT country, earlier.maj_weather_description AS from_description,
        later.maj_weather_description AS to_description, count(*) AS transitions,
        count(*) / sum(count(*)) OVER (PARTITION BY country, from_description) AS probability
    FROM buckets earlier JOIN buckets later USING (country, city_name)
    WHERE later.record_date = earlier.record_date + INTERVAL 3 HOUR GROUP BY 1, 2, 3
"""

WIND_ROSE = f"""
    SELECT country, city_name,
        if(wind_speed < 0.5, 'calm',
           ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][round(wind_deg / 45)::INT + 1]
        ) AS sector,
        count(*) AS readings,
        count(*) / sum(count(*)) OVER (PARTITION BY country, city_name) AS reading_share,
        {truncated_mean_sql("wind_speed", 2)} AS avg_wind_speed, max(wind_gust) AS max_gust
    FROM raw_weather_data WHERE {HAS_CITY} AND wind_speed >= 0 AND wind_deg BETWEEN 0 AND 360
    GROUP BY 1, 2, 3
"""

WEATHER_ROLLUP_LEVELS = f"""
    SELECT CASE grouping(country, city_name, week_start)
            WHEN 0 THEN 'city_week' WHEN 2 THEN 'country_week' WHEN 6 THEN 'week' ELSE 'total'
        END AS grain,
        country, city_name, week_start, count(*) AS row_count,
        count(DISTINCT (country, city_name)) AS cities, {truncated_mean_sql("temperature", 1)} AS avg_temp,
        min(temp_min) AS min_temp, max(temp_max) AS max_temp,
        {truncated_mean_sql("wind_speed", 2)} AS avg_wind_speed
    FROM (SELECT *, date_trunc('week', {day(OBSERVED_AT)})::DATE AS week_start
          FROM raw_weather_data WHERE {IS_USABLE})
    GROUP BY GROUPING SETS (
        (country, city_name, week_start), (country, week_start), (week_start), ())
"""

TEMPERATURE_ROLLING_24H = f"""
    SELECT DISTINCT country, city_name, {OBSERVED_AT} AS observed_at,
        count(*) OVER last_day AS readings,
        {truncated_divide("sum(temperature) OVER last_day", "count(*) OVER last_day", 1)} AS avg_temp,
        min(temperature) OVER last_day AS low_temp, max(temperature) OVER last_day AS high_temp
    FROM {_READINGS}
    WINDOW last_day AS (
        PARTITION BY country, city_name
        ORDER BY epoch_us({OBSERVED_AT}) RANGE 86399999999 PRECEDING)
"""

TEMPERATURE_HOURLY_RESAMPLE = f"""
    WITH points AS (
        SELECT country, city_name, epoch_us({OBSERVED_AT}) AS time,
            epoch_us({bucket(OBSERVED_AT, 1)}) AS hour,
            {truncated_mean_sql("temperature", 2)} AS value
        FROM {_READINGS} GROUP BY 1, 2, 3, 4),
    spans AS (
        SELECT *, lead(time) OVER in_time - time AS span, lead(value) OVER in_time - value AS rise
        FROM points WINDOW in_time AS (PARTITION BY country, city_name ORDER BY time)),
    inside AS (
        SELECT *, unnest(range(hour + 3600000000, time + span, 3600000000)) AS grid,
            (value * 100)::HUGEINT * span AS start_cents, (rise * 100)::HUGEINT AS rise_cents
        FROM spans WHERE span <= 6 * 3600000000)
    SELECT country, city_name, make_timestamptz(time) AS grid_time, value AS temperature,
        false AS interpolated
    FROM points WHERE time = hour
    UNION ALL
    SELECT country, city_name, make_timestamptz(grid),
        (((start_cents + rise_cents * (grid - time)) // span)::DECIMAL(30,0) * 0.01)::DECIMAL(18,2),
        true
    FROM inside
"""

FROST_SPELLS = f"""
    WITH frost AS (
        SELECT country, city_name, {day(OBSERVED_AT)} AS date, min(temp_min) AS low
        FROM raw_weather_data WHERE {IS_USABLE} GROUP BY ALL HAVING low < 0)
    SELECT country, city_name, min(date) AS first_day, max(date) AS last_day,
        count(*)::INT AS frost_days,
        min(low) AS min_temp, first(date ORDER BY low, date) AS coldest_day
    FROM (
        SELECT *,
            date - (row_number() OVER (PARTITION BY country, city_name ORDER BY date))::INT AS spell
        FROM frost)
    GROUP BY country, city_name, spell
"""

CONGESTION_WEEKLY_PROFILE = f"""
    SELECT city, frc, isodow({clock(EXTRACTED_AT)})::INT AS day_of_week,
        hour({clock(EXTRACTED_AT)})::INT AS hour_of_day, count(*) AS observations,
        {truncated_mean_sql("currentspeed", 1)} AS avg_speed, avg({SPEED_RATIO}) AS avg_speed_ratio,
        count(*) FILTER ({IS_CONGESTED}) AS congested
    FROM {_TRAFFIC_BUCKETS}
    WHERE frc IS NOT NULL AND {SPEED_RATIO} IS NOT NULL AND roadclosure IS NOT TRUE
    GROUP BY 1, 2, 3, 4
"""

TOP_CONGESTED_SEGMENTS = f"""
    SELECT {SEGMENT_KEY}, record_date, (row_number() OVER (
            PARTITION BY city, record_date
            ORDER BY avg_delay DESC, {SEGMENT_KEY}))::INT AS delay_rank,
        observations, avg_delay
    FROM (
        SELECT {SEGMENT_KEY}, {day(EXTRACTED_AT)} AS record_date, count(*) AS observations,
            {truncated_mean_sql("delay", 1)} AS avg_delay
        FROM (SELECT *, currenttraveltime::DECIMAL(30,6) - freeflowtraveltime AS delay
            FROM {segments()})
        WHERE delay IS NOT NULL AND roadclosure IS NOT TRUE GROUP BY 1, 2, 3, 4, 5)
    QUALIFY delay_rank <= 5
"""

ROAD_CLOSURE_EPISODES = f"""
    WITH polls AS (
        SELECT {SEGMENT_KEY}, {EXTRACTED_AT} AS time, bool_or(roadclosure) AS closed
        FROM {segments()} WHERE roadclosure IS NOT NULL GROUP BY ALL)
    SELECT {SEGMENT_KEY}, min(time) AS closed_from, max(time) AS last_closed, reopened_at,
        count(*) AS closed_polls
    FROM (
        SELECT *, min(if(closed, NULL, time))
            OVER (PARTITION BY {SEGMENT_KEY} ORDER BY time DESC) AS reopened_at
        FROM polls)
    WHERE closed GROUP BY ALL
"""

TRAVEL_TIME_RELIABILITY = f"""
    SELECT {SEGMENT_KEY}, count(*) AS observations,
        {percentile("currenttraveltime", 50)} AS median_traveltime,
        {percentile("currenttraveltime", 95)} AS p95_traveltime,
        (p95_traveltime - median_traveltime) / median_traveltime AS buffer_index
    FROM {segments()} WHERE currenttraveltime > 0 AND roadclosure IS NOT TRUE GROUP BY {SEGMENT_KEY}
"""

TRAFFIC_INCIDENTS = f"""
    WITH moving AS (
        SELECT id, {SEGMENT_KEY}, {EXTRACTED_AT},
            (hour({clock(EXTRACTED_AT)}) // 3 * 3)::INT AS slot_hour,
            currentspeed
        FROM {segments()} WHERE currentspeed IS NOT NULL AND roadclosure IS NOT TRUE)
    SELECT moving.*, usual_speed, peers FROM moving NATURAL JOIN (
        SELECT {SEGMENT_KEY}, slot_hour, {percentile("currentspeed", 50)} AS usual_speed,
            count(*) AS peers
        FROM moving GROUP BY {SEGMENT_KEY}, slot_hour)
    WHERE peers >= 8 AND currentspeed < usual_speed::DECIMAL(30,6) * 0.6
"""

CONGESTION_GRID_MAP = f"""
    SELECT lat_cell, lon_cell, {day(EXTRACTED_AT)} AS record_date, count(*) AS observations,
        count(*) FILTER (roadclosure) AS closures, avg({SPEED_RATIO}) AS avg_speed_ratio
    FROM raw_traffic_data JOIN (
        SELECT DISTINCT traffic_data_id AS id, floor(100 * latitude)::INT AS lat_cell,
            floor(100 * longitude)::INT AS lon_cell
        FROM raw_coord_data WHERE latitude IS NOT NULL AND longitude IS NOT NULL) USING (id)
    WHERE record_date IS NOT NULL GROUP BY 1, 2, 3
"""

TRAFFIC_WEATHER_ASOF = f"""
    SELECT id, city, road.{EXTRACTED_AT}, currentspeed, {OBSERVED_AT} AS observed_at, temperature,
        weather_description, visibility
    FROM raw_traffic_data road LEFT JOIN raw_weather_data sky
      ON city = city_name
     AND {OBSERVED_AT} BETWEEN road.{EXTRACTED_AT} - INTERVAL 3 HOUR AND road.{EXTRACTED_AT}
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY {OBSERVED_AT} DESC, sky.{EXTRACTED_AT} DESC NULLS LAST,
        temperature NULLS LAST, weather_description NULLS LAST, visibility NULLS LAST) = 1
"""

TRAFFIC_WEATHER_FACTS_3H = f"""
    SELECT city, record_date, count(*) - count(id) AS weather_rows,
        {truncated_mean_sql("temperature", 1)} AS avg_temp,
        {truncated_mean_sql("visibility", 1)} AS avg_visibility, count(id) AS traffic_rows,
        {truncated_mean_sql("currentspeed", 1)} AS avg_speed,
        {truncated_mean_sql("freeflowspeed", 1)} AS avg_freeflowspeed,
        sum(roadclosure::INT)::BIGINT AS road_closure_occurances
    FROM (FROM {_WEATHER_BUCKETS} UNION ALL BY NAME FROM {_TRAFFIC_BUCKETS}) GROUP BY 1, 2
"""

CONGESTION_BY_WEATHER_AND_LIGHT = f"""
    SELECT frc, weather_main, is_dark, count(*) AS observations,
        count(*) FILTER (roadclosure) AS closures,
        avg({SPEED_RATIO}) AS avg_speed_ratio
    FROM {_TRAFFIC_BUCKETS}
    JOIN ({winner(_WEATHER_BUCKETS, "city, record_date", "weather_main")}) USING (city, record_date)
    JOIN (SELECT city, record_date, {DAYLIGHT_PHASE} AS is_dark
          FROM {_WEATHER_BUCKETS} GROUP BY 1, 2) USING (city, record_date)
    GROUP BY 1, 2, 3
"""

VISIBILITY_SPEED_REGRESSION = f"""
    SELECT city, frc, count(*) AS observations, regr_slope(y, x) AS slope,
        regr_intercept(y, x) AS intercept
    FROM (SELECT *, {SPEED_RATIO} AS y FROM {_TRAFFIC_BUCKETS})
    JOIN (SELECT city, record_date, {truncated_mean_sql("visibility", 0)} / 1000 AS x
          FROM {_WEATHER_BUCKETS} GROUP BY 1, 2) USING (city, record_date)
    WHERE frc IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND roadclosure IS NOT TRUE
    GROUP BY 1, 2 HAVING count(*) >= 10 AND count(DISTINCT x) >= 2
"""

SEGMENT_NEAREST_STATION = f"""
    WITH places AS (
        SELECT rough_latitude, rough_longitude, count(*) AS observations FROM {positions()}
        WHERE abs(rough_latitude) <= 90 AND abs(rough_longitude) <= 180 GROUP BY ALL),
    stations AS (
        SELECT DISTINCT city_id, lat, lon FROM raw_weather_data
        WHERE city_id IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180)
    FROM places NATURAL LEFT JOIN (
        SELECT *, {distance_km("rough_latitude", "rough_longitude", "lat", "lon")} AS distance_km
        FROM places, stations WHERE distance_km <= 100
        QUALIFY row_number() OVER (
            PARTITION BY rough_latitude, rough_longitude
            ORDER BY round(distance_km, 9), city_id, lat, lon) = 1)
"""
