"""Asking the weather and traffic services over HTTP.

Addresses in DataFrames never hold an API key. The transport adds it at the last moment and blanks
it out of whatever comes back.
"""

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame

from citymetrics.functions.times import now
from citymetrics.schemas import EXTRACTED_AT

# Takes an address and a timeout in seconds. Returns the status and the body, or raises.
Transport = Callable[[str, float], tuple[int, str]]

ATTEMPT_SCHEMA = f"""
    url string, attempt int, http_status int, payload string, error string, {EXTRACTED_AT} timestamp
"""
_ATTEMPT_ARROW_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "attempt": pa.int32(),
        "http_status": pa.int32(),
        "payload": pa.string(),
        "error": pa.string(),
        EXTRACTED_AT: pa.timestamp("us", "UTC"),
    }
)


@dataclass(frozen=True)
class HttpTransport:
    """Sends GET requests, with the API key in the query parameter that the service expects."""

    key_parameter: str
    api_key: str = field(repr=False)

    def __post_init__(self):
        if not self.api_key:
            raise ValueError("An API key is required")

    def __call__(self, url: str, timeout: float) -> tuple[int, str]:
        credentials = urllib.parse.urlencode({self.key_parameter: self.api_key})
        try:
            response = urllib.request.urlopen(f"{url}&{credentials}", timeout=timeout)
        except urllib.error.HTTPError as refusal:
            response = refusal
        with response:
            body = response.read().decode("utf-8", errors="replace")
        for spelling in (self.api_key, urllib.parse.quote_plus(self.api_key)):
            body = body.replace(spelling, "***")
        return response.status, body


@dataclass(frozen=True)
class FetchPolicy:
    """How patiently to ask, and how hard: at most ``tasks * threads`` requests are open at once.

    Without a number of ``tasks``, there is one for each core of the cluster.
    """

    timeout: timedelta = timedelta(seconds=10)
    retries: int = 3
    retry_delay: timedelta = timedelta(minutes=5)
    tasks: int | None = None
    threads: int = 8
    clock: Callable[[], datetime] = now
    sleep: Callable[[float], object] = time.sleep


def _send_request(
    transport: Transport, url: str, attempt: int, policy: FetchPolicy
) -> dict:
    status = payload = error = None
    try:
        status, payload = transport(url, policy.timeout.total_seconds())
    except Exception as failure:
        # Only the kind of failure is kept: messages tend to quote the address, key included.
        error = type(failure).__name__
    return dict(
        zip(
            _ATTEMPT_ARROW_SCHEMA.names,
            (url, attempt, status, payload, error, policy.clock()),
        )
    )


def fetch(
    urls: DataFrame, transport: Transport, policy: FetchPolicy, attempt: int
) -> DataFrame:
    """Ask once for each distinct ``url``.

    Every evaluation sends the requests again, so store the result before using it twice.
    """
    # Only the application waits, so its way of waiting does not travel with the tasks.
    policy = replace(policy, sleep=time.sleep)

    def fetch_share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(policy.threads) as pool:
            for group in (batch["url"].to_pylist() for batch in batches):
                rows = pool.map(
                    lambda url: _send_request(transport, url, attempt, policy), group
                )
                yield pa.RecordBatch.from_pylist(list(rows), _ATTEMPT_ARROW_SCHEMA)

    tasks = policy.tasks or urls.sparkSession.sparkContext.defaultParallelism
    return (
        urls.select("url")
        .distinct()
        .repartition(tasks)
        .mapInArrow(fetch_share, ATTEMPT_SCHEMA)
    )
