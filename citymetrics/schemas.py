"""The columns of the three staging tables, in CSV order, and the values that each may hold."""

from dataclasses import dataclass
from typing import Literal

# Despite its name, this column says when the weather was observed.
OBSERVED_AT = "data_received_timestamp_utc"
# When a row was fetched. It is the only time that traffic has.
EXTRACTED_AT = "extraction_timestamp_utc"
# The UTC date by which stored tables are partitioned.
PARTITION_DAY = "day"

CITY_KEY_COLUMNS = ["country", "city_name"]
SEGMENT_KEY_COLUMNS = ["city", "frc", "rough_latitude", "rough_longitude"]

# The values of weather_main.
WET_WEATHER = ["Rain", "Snow", "Storm"]
BAD_WEATHER = ["Fog", *WET_WEATHER]
WEATHER_KINDS = ["Fair", "Cloudy", *BAD_WEATHER]


@dataclass(frozen=True)
class Domain:
    """The values of a column: how they are written as text, and the type that stores them."""

    kind: Literal["text", "integer", "decimal", "boolean", "uuid", "timestamp"]
    sql_type: str
    max_length: int | None = None


def text(max_length: int) -> Domain:
    return Domain("text", "string", max_length)


INT = Domain("integer", "int")
BIGINT = Domain("integer", "bigint")
NUMBER = Domain("decimal", "decimal(18,6)")
LATITUDE = Domain("decimal", "decimal(10,8)")
LONGITUDE = Domain("decimal", "decimal(11,8)")
BOOLEAN = Domain("boolean", "boolean")
UUID = Domain("uuid", "string")
TIMESTAMP = Domain("timestamp", "timestamp")


@dataclass(frozen=True)
class RecordLayout:
    """One kind of record: its table, the word for it in landing file names, and its columns."""

    table: str
    file_kind: str
    domains: dict[str, Domain]

    @property
    def columns(self) -> list[str]:
        return list(self.domains)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {domain.sql_type}" for name, domain in self.domains.items()
        )


WEATHER = RecordLayout(
    table="raw_weather_data",
    file_kind="weather",
    domains={
        "city_name": text(255),
        "city_id": BIGINT,
        "lon": NUMBER,
        "lat": NUMBER,
        "temperature": NUMBER,
        "feels_like": NUMBER,
        "temp_min": NUMBER,
        "temp_max": NUMBER,
        "pressure": INT,
        "humidity": INT,
        "sea_level": INT,
        "grnd_level": INT,
        "weather_id": INT,
        "weather_main": text(255),
        "weather_description": text(255),
        "weather_icon": text(10),
        "wind_speed": NUMBER,
        "wind_deg": INT,
        "wind_gust": NUMBER,
        "clouds_all": INT,
        "visibility": INT,
        "country": text(5),
        "sunrise_utc": TIMESTAMP,
        "sunset_utc": TIMESTAMP,
        OBSERVED_AT: TIMESTAMP,
        EXTRACTED_AT: TIMESTAMP,
    },
)

TRAFFIC = RecordLayout(
    table="raw_traffic_data",
    file_kind="main_traffic",
    domains={
        "id": UUID,
        "city": text(255),
        "frc": text(10),
        "currentspeed": NUMBER,
        "freeflowspeed": NUMBER,
        "currenttraveltime": NUMBER,
        "freeflowtraveltime": NUMBER,
        "confidence": NUMBER,
        "roadclosure": BOOLEAN,
        EXTRACTED_AT: TIMESTAMP,
    },
)

VERTICES = RecordLayout(
    table="raw_coord_data",
    file_kind="coord_traffic",
    domains={
        "latitude": LATITUDE,
        "longitude": LONGITUDE,
        EXTRACTED_AT: TIMESTAMP,
        "traffic_data_id": UUID,
    },
)

# One row per configured poller. Weather pollers ask for a city, traffic pollers for a "lat,lon".
TARGET_SCHEMA = "target_id bigint, feed string, city string, lat_lon_point string"

# One row per request to a service. Only traffic requests have a point.
REQUEST_SCHEMA = f"""
    fetch_id bigint, target_id bigint, city string, lat_lon_point string, scheduled_utc timestamp,
    attempt int, http_status int, payload string, {EXTRACTED_AT} timestamp
"""

# One row per landed CSV file.
LANDED_FILE_SCHEMA = "file_path string, csv_text string"
