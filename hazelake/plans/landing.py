"""Landing layer: fetch and store raw API responses for every listed location."""

import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hazelake.feeds import AIR, LOCATION, WEATHER
from hazelake.quality.coverage import refetch_plan
from hazelake.session import run_concurrently
from hazelake.sources.capitals import indian_capitals
from hazelake.sources.fetch import TASKS, Service, fetch
from hazelake.sources.lake import Lake
from hazelake.sources.schemas import INGEST_RUNS, LOCATIONS, RESPONSES
from hazelake.sources.storage import cached

log = logging.getLogger(__name__)

_STRICT_CSV = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "escape": '"',
}


class Run(NamedTuple):
    """An ingestion run and its inclusive date range."""

    run_id: int
    start_date: date
    end_date: date


def add_locations(lake: Lake, csv: str | None = None) -> None:
    """Validate and insert locations to fetch, skipping states that are already listed.

    Reads a CSV file with the header ``state,capital,latitude,longitude``, or defaults to the
    capitals of India.
    """
    if csv is None:
        locations = indian_capitals(lake.spark)
    else:
        locations = lake.spark.read.csv(csv, LOCATIONS.schema, **_STRICT_CSV)
    has_valid_coordinates = (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    valid_df = (
        locations.dropna()
        .filter(has_valid_coordinates)
        .dropDuplicates(list(LOCATIONS.key))
    )
    if valid_df.count() != locations.count():
        raise ValueError(
            "each place needs its own state, a capital and coordinates in degrees"
        )
    lake.table(LOCATIONS).insert_missing(locations)


def create_run(lake: Lake, first: date | None = None, last: date | None = None) -> Run:
    """Record a new ingestion run for a date range. Both bounds default to today in UTC."""
    now = datetime.now(UTC)
    first = first or now.date()
    last = last or now.date()
    if first > last:
        raise ValueError(f"the range from {first} to {last} holds no day")
    runs = lake.table(INGEST_RUNS)
    run_id = (runs.read().agg(F.max("run_id")).first()[0] or 0) + 1
    runs.append(
        lake.spark.createDataFrame([(run_id, now, first, last)], INGEST_RUNS.schema)
    )
    log.info("run %d asks for the days from %s to %s", run_id, first, last)
    return Run(run_id, first, last)


def read_runs(lake: Lake) -> DataFrame:
    """Read all recorded ingestion runs so their date ranges can be refetched."""
    return lake.input(INGEST_RUNS).read()


def _fetch_and_append(lake: Lake, service: Service, requests: DataFrame) -> None:
    lake.table(RESPONSES[service.feed]).append(fetch(service, requests))


def land_responses(lake: Lake, services: Sequence[Service], runs: DataFrame) -> None:
    """Fetch responses for every listed location and run, and append them to each feed's table."""
    requests = lake.input(LOCATIONS).read().crossJoin(runs.select(*Run._fields))
    run_concurrently(
        lake.spark,
        [partial(_fetch_and_append, lake, service, requests) for service in services],
    )


def backfill_missing_days(lake: Lake, services: Sequence[Service]) -> Run | None:
    """Refetch days with no usable bronze data in a new run. Return ``None`` if none are missing."""
    locations = lake.input(LOCATIONS).read()
    with cached(
        refetch_plan(lake.spark, lake.source).join(locations, list(LOCATION))
    ) as plan:
        first, last = plan.agg(F.min("start_date"), F.max("end_date")).first()
        if first is None:
            return None
        run = create_run(lake, first, last)
        requests = plan.withColumn("run_id", lit(run.run_id).cast("long"))
        jobs = [
            partial(
                _fetch_and_append,
                lake,
                service,
                requests.filter(col("feed") == service.feed.name),
            )
            for service in services
        ]
        run_concurrently(lake.spark, jobs)
    return run


def _build_services(air_url: str, weather_url: str, tasks: int) -> list[Service]:
    return [
        Service(AIR, air_url, tasks=tasks),
        Service(WEATHER, weather_url, tasks=tasks),
    ]


def fetch_feeds(
    lake: Lake,
    air_url: str,
    weather_url: str,
    first: date | None = None,
    last: date | None = None,
    tasks: int = TASKS,
) -> Run:
    """Ingest both feeds for every listed location over a date range, defaulting to today.

    ``tasks`` sets the number of concurrent fetch tasks per service.
    """
    run = create_run(lake, first, last)
    runs = lake.table(INGEST_RUNS).read().filter(col("run_id") == run.run_id)
    land_responses(lake, _build_services(air_url, weather_url, tasks), runs)
    return run


def fetch_missing(
    lake: Lake, air_url: str, weather_url: str, tasks: int = TASKS
) -> Run | None:
    """Backfill both feeds for each listed location's missing days."""
    return backfill_missing_days(lake, _build_services(air_url, weather_url, tasks))
