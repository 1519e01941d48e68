"""Build and parse landing file names: ``<city>_<kind>_<yyyyMMdd_HHmmss>_UTC.csv``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
)

from citymetrics.functions.times import utc_date
from citymetrics.schemas import TRAFFIC, VERTICES

# Anchored at the end, because a city name may itself contain a file kind.
_TRAFFIC_SUFFIX_PATTERN = (
    rf"_({TRAFFIC.file_kind}|{VERTICES.file_kind})(_\d{{8}}_\d{{6}}_UTC\.csv)\z"
)


def landing_label(city: str, file_kind: str, timestamp: str) -> Column:
    """Build the file name for a city's extract, or null if the city or timestamp is null."""
    seconds = f"pmod(unix_seconds({timestamp}), 86400)"
    hhmmss = (
        f"{seconds} div 3600 * 10000 + {seconds} div 60 % 60 * 100 + {seconds} % 60"
    )
    return concat(
        city,
        lit(f"_{file_kind}_"),
        replace(utc_date(timestamp).cast("string"), lit("-")),
        expr(f"concat('_', lpad(string({hhmmss}), 6, '0'), '_UTC.csv')"),
    )


def traffic_file_kind(path: str) -> Column:
    """Extract the kind from a traffic file name, or an empty string if the name does not match."""
    return regexp_extract(path, _TRAFFIC_SUFFIX_PATTERN, 1)


def pair_name(path: str) -> Column:
    """Return the key shared by both files of a traffic fetch: the path with ``*`` as the kind."""
    return regexp_replace(path, _TRAFFIC_SUFFIX_PATTERN, "_*$2")


def label_time(path: str) -> Column:
    """Extract the UTC timestamp from a file name, or null if the name does not match."""
    raw_timestamp = regexp_extract(path, r"(\d{8}_\d{6}_UTC)\.csv\z", 1)
    iso = regexp_replace(
        raw_timestamp, r"(....)(..)(..)_(..)(..)(..)_UTC", "$1-$2-$3 $4:$5:$6Z"
    )
    return iso.try_cast("timestamp")
