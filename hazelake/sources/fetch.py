"""Fetch a feed over HTTP on the executors.

A service takes ``latitude``, ``longitude``, ``start_date``, ``end_date`` and the requested
variables as query parameters. Responses are stored verbatim and validated later, at load time.
"""

import logging
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, xxhash64

from hazelake.feeds import LOCATION, Feed
from hazelake.sources.schemas import RESPONSES

log = logging.getLogger(__name__)

# Takes a URL and a timeout in seconds, and returns the status code and the body.
Transport = Callable[[str, float], tuple[int, str]]

# Public APIs are rate-limited, so default parallelism is low regardless of cluster size.
TASKS = 8

_TOO_MANY_REQUESTS = 429
_FIRST_SERVER_ERROR = 500

# Maximum number of response bodies a task holds in memory at a time.
_RESPONSES_PER_BATCH = 512


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the status code and decoded body."""
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class Service:
    """A feed's HTTP endpoint, with its timeout, retry and concurrency settings.

    At most ``tasks * connections_per_task`` requests are in flight, regardless of cluster size.
    """

    feed: Feed
    url: str
    timeout_seconds: float = 10
    attempts: int = 3
    backoff_seconds: float = 1
    tasks: int = TASKS
    connections_per_task: int = 4
    transport: Transport = http_get

    def request_url(self) -> Column:
        """Build the request URL from a row's coordinates and date range."""
        parameters = {
            "latitude": col("latitude"),
            "longitude": col("longitude"),
            self.feed.section: lit(",".join(self.feed.variables)),
            "start_date": col("start_date"),
            "end_date": col("end_date"),
        }
        pairs = (concat_ws("=", lit(name), value) for name, value in parameters.items())
        base_url = self.url + ("&" if "?" in self.url else "?")
        return concat(lit(base_url), concat_ws("&", *pairs))

    def get(self, url: str) -> str | None:
        """Return the last response body for a URL, or None if the service never responded.

        Timeouts, connection errors, throttling and server errors are retried with exponential
        backoff.
        """
        body = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            try:
                status, body = self.transport(url, self.timeout_seconds)
            except (OSError, HTTPException) as error:
                log.info("%s feed, attempt %d: %r", self.feed.name, attempt + 1, error)
                continue
            if status != _TOO_MANY_REQUESTS and status < _FIRST_SERVER_ERROR:
                break
        return body


def fetch(service: Service, requests: DataFrame) -> DataFrame:
    """Fetch one response per request, with a null body if the service was unreachable.

    A request has a location, a ``run_id``, a ``start_date`` and an ``end_date``. ``fetch_id``
    depends only on the request, so a task that is retried after executor loss produces the
    same IDs.
    """
    spec = RESPONSES[service.feed]

    def fetch_url(url: str) -> tuple[str | None, datetime]:
        return service.get(url), datetime.now(UTC)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(service.connections_per_task) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                    chunk = batch.slice(offset, _RESPONSES_PER_BATCH)
                    bodies, times = zip(*pool.map(fetch_url, chunk["url"].to_pylist()))
                    yield (
                        chunk.drop_columns("url")
                        .append_column(
                            "fetched_at", pa.array(times, pa.timestamp("us", "UTC"))
                        )
                        .append_column("body", pa.array(bodies, pa.string()))
                    )

    request_columns = [
        name for name in spec.columns if name not in ("fetched_at", "body")
    ]
    return (
        requests.withColumn("fetch_id", xxhash64("run_id", *LOCATION, "start_date"))
        .repartition(service.tasks, "fetch_id")
        .select(*request_columns, service.request_url().alias("url"))
        .mapInArrow(fetch_partition, spec.schema)
    )
