"""Health checks for the weather and traffic APIs: poll outcomes and response schema drift."""

import json
from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    count,
    inline,
    lit,
    when,
    zeroifnull,
)

from citymetrics.operators.spreading import repartition_if_small
from citymetrics.schemas import EXTRACTED_AT
from citymetrics.sources.answers import HTTP_OK, payload_skeleton

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_FIELDS = pa.list_(pa.struct({"json_path": pa.string(), "json_type": pa.string()}))


def summarize_run_outcomes(targets: DataFrame, requests: DataFrame) -> DataFrame:
    """Count each poller's hourly runs by outcome: first-try success, retry success or failure."""
    succeeded = col("http_status").eqNullSafe(HTTP_OK)
    runs = requests.groupBy("target_id", "scheduled_utc").agg(
        count("*").alias("requests"),
        bool_or(succeeded).alias("succeeded"),
        bool_or(succeeded & (col("attempt") == 1)).alias("at_once"),
        F.max(when(succeeded, col(EXTRACTED_AT))).alias("last_success"),
    )
    count_exprs = {
        "requests": "sum(requests)",
        "runs": "count(*)",
        "first_try_runs": "count_if(at_once)",
        "recovered_runs": "count_if(succeeded AND NOT at_once)",
        "failed_runs": "count_if(NOT succeeded)",
    }
    poller_stats = runs.groupBy("target_id").agg(
        *[F.expr(expr).alias(name) for name, expr in count_exprs.items()],
        F.max("last_success").alias("last_success"),
    )
    return targets.join(poller_stats, "target_id", "left").select(
        "target_id",
        "feed",
        "city",
        *[zeroifnull(name).alias(name) for name in count_exprs],
        "last_success",
    )


def _iter_json_fields(skeleton: str) -> Iterator[tuple[str, str]]:
    """Yield (path, type) for every value nested in a JSON object, or nothing for other input."""
    try:
        # Python accepts NaN and Infinity, which are invalid JSON. Parsing as int rejects them.
        root = json.loads(skeleton, parse_constant=int)
    except ValueError:
        return
    stack = list(root.items()) if isinstance(root, dict) else []
    while stack:
        path, value = stack.pop()
        yield path.encode(errors="replace").decode(), _JSON_TYPES[type(value)]
        if isinstance(value, dict):
            stack.extend((f"{path}.{key}", member) for key, member in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", element) for element in value)


def _extract_distinct_fields(skeletons: pa.Array) -> pa.Array:
    fields = [
        sorted(set(_iter_json_fields(text))) if text else []
        for text in skeletons.to_pylist()
    ]
    return pa.array(fields, _FIELDS)


def build_field_inventory(requests_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Return each feed's JSON paths and types, with request counts and first and last seen times.

    Responses are grouped by payload skeleton first, so only the few distinct skeletons in each
    feed need to be traversed.
    """
    ok_responses = [
        repartition_if_small(requests.filter(col("http_status") == HTTP_OK)).select(
            lit(feed).alias("feed"), payload_skeleton().alias("outline"), EXTRACTED_AT
        )
        for feed, requests in requests_by_feed.items()
    ]
    fields_udf = arrow_udf(
        _extract_distinct_fields, "array<struct<json_path: string, json_type: string>>"
    )
    skeleton_stats = (
        reduce(DataFrame.union, ok_responses)
        .groupBy("feed", "outline")
        .agg(
            count("*").alias("requests"),
            F.min(EXTRACTED_AT).alias("first_seen"),
            F.max(EXTRACTED_AT).alias("last_seen"),
        )
    )
    return (
        skeleton_stats.select("*", inline(fields_udf("outline")))
        .groupBy("feed", "json_path", "json_type")
        .agg(
            F.sum("requests").alias("requests"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
