"""DuckDB SQL fragments shared by the ``expected_sql`` modules.

Those modules are deliberately naive reference implementations that use plain windows and joins
and are not optimized for scale. No production job runs them.
"""

from citymetrics.schemas import EXTRACTED_AT, OBSERVED_AT


def bucket(timestamp: str, hours: int) -> str:
    micros = f"epoch_us({timestamp})"
    width = hours * 3_600_000_000
    return f"make_timestamptz({micros} - ({micros} % {width} + {width}) % {width})"


def clock(timestamp: str) -> str:
    """Return SQL that converts ``timestamp`` to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def day(timestamp: str) -> str:
    return f"{clock(timestamp)}::DATE"


def truncated_divide(total: str, count: str, scale: int) -> str:
    """Return SQL for ``total / count``, truncated toward zero to ``scale`` decimal places.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    unscaled = f"(({total}) * 100000000)::HUGEINT * {10**scale} // (({count})::HUGEINT * 100000000)"
    return (
        f"(({unscaled})::DECIMAL(30,0) * {10**-scale:.{scale}f})::DECIMAL(18,{scale})"
    )


def truncated_mean_sql(value: str, scale: int) -> str:
    return truncated_divide(f"sum({value})", f"count({value})", scale)


def rounded_mean_sql(value: str, scale: int) -> str:
    """Return SQL for the mean of ``value``, rounded half away from zero."""
    total = f"(sum({value}) * 1000000)::HUGEINT"
    count = f"(count({value})::HUGEINT * 1000000)"
    unscaled = f"(2 * {total} * {10**scale} + sign({total}) * {count}) // (2 * {count})"
    return f"(({unscaled})::DECIMAL(26,0) * {10**-scale:.{scale}f})::DECIMAL({12 + scale},{scale})"


def percentile(value: str, percent: int) -> str:
    return f"list_sort(list({value}))[(count({value}) * {percent} + 99) // 100]"


def winner(relation: str, keys: str, value: str) -> str:
    """Return a query for the mode (most frequent ``value``) of each group."""
    return f"""
        SELECT {keys}, {value} FROM {relation} GROUP BY {keys}, {value}
        QUALIFY row_number()
            OVER (PARTITION BY {keys} ORDER BY count(*) DESC, {value} NULLS LAST) = 1
    """


DAYLIGHT_PHASE = """CASE
    WHEN record_date >= max(sunrise_utc) - INTERVAL 60 MINUTE AND record_date < max(sunrise_utc)
        THEN 1
    WHEN record_date BETWEEN max(sunset_utc) AND max(sunset_utc) + INTERVAL 80 MINUTE THEN 2
    WHEN record_date < max(sunrise_utc) - INTERVAL 60 MINUTE THEN 3
    WHEN record_date > max(sunset_utc) + INTERVAL 80 MINUTE THEN 3
    ELSE 0 END"""

HAS_CITY = "country IS NOT NULL AND city_name IS NOT NULL"
IS_USABLE = f"{HAS_CITY} AND {OBSERVED_AT} IS NOT NULL"
SPEED_RATIO = "CASE WHEN freeflowspeed > 0 THEN currentspeed / freeflowspeed END"
IS_CONGESTED = "currentspeed::DECIMAL(30,6) * 2 < freeflowspeed"


def positions(vertices: str = "raw_coord_data") -> str:
    return f"""(
        SELECT traffic_data_id AS id, {truncated_mean_sql("latitude", 3)} AS rough_latitude,
               {truncated_mean_sql("longitude", 3)} AS rough_longitude
        FROM {vertices} WHERE traffic_data_id IS NOT NULL GROUP BY 1)"""


def segments(
    observations: str = "raw_traffic_data", vertices: str = "raw_coord_data"
) -> str:
    """Return a subquery for observations with a non-null segment key and timestamp."""
    return f"""(
        SELECT * FROM {observations} JOIN {positions(vertices)} USING (id)
        WHERE city IS NOT NULL AND frc IS NOT NULL AND {EXTRACTED_AT} IS NOT NULL
          AND rough_latitude IS NOT NULL AND rough_longitude IS NOT NULL)"""


SEGMENT_KEY = "city, frc, rough_latitude, rough_longitude"


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    lat_term = f"sin(radians({lat_b} - {lat_a}) / 2) ** 2"
    lon_term = f"sin(radians({lon_b} - {lon_a}) / 2) ** 2"
    haversine = (
        f"{lat_term} + cos(radians({lat_a})) * cos(radians({lat_b})) * {lon_term}"
    )
    return f"2 * 6371 * asin(sqrt(least(1, {haversine})))"
