"""Tests for API fetching and ingestion. Services are mocked, so no connection is opened."""

import io
import json
from datetime import UTC, date, datetime
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest

from hazelake.feeds import AIR, WEATHER
from hazelake.plans import landing
from hazelake.sources import fetch
from hazelake.sources.fetch import Service
from hazelake.sources.lake import Lake
from hazelake.sources.schemas import LOCATIONS
from tests.building import weather
from tests.comparing import sorted_tuples

RUN = landing.Run(1, date(2024, 3, 1), date(2024, 3, 2))


def make_scripted_service(*outcomes):
    """Return a service that replays the outcomes in order, and the list of unconsumed outcomes."""
    remaining = list(outcomes)

    def transport(url, timeout):
        outcome = remaining.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    return (
        Service(AIR, "https://air.invalid/", backoff_seconds=0, transport=transport),
        remaining,
    )


def make_northern_only_service(feed):
    """Build a service that returns one row filled with the latitude, or times out if negative."""
    suffix = "T00:00" if feed is AIR else ""

    def transport(url, timeout):
        params = dict(parse_qsl(urlsplit(url).query))
        if float(params["latitude"]) < 0:
            raise TimeoutError
        arrays = dict.fromkeys(
            params[feed.section].split(","), [float(params["latitude"])]
        )
        return 200, json.dumps(
            {feed.section: {"time": [params["end_date"] + suffix], **arrays}}
        )

    return Service(
        feed, "https://feed.invalid/", backoff_seconds=0, tasks=2, transport=transport
    )


def test_request_url_includes_coordinates_dates_and_variables(spark):
    request_df = spark.createDataFrame(
        [{"latitude": 1.5, "longitude": -2.25, **RUN._asdict()}]
    )
    service = Service(WEATHER, "https://weather.invalid/v1?tier=free")
    (url,) = request_df.select(service.request_url()).first()
    assert url == (
        "https://weather.invalid/v1?tier=free&latitude=1.5&longitude=-2.25"
        f"&daily={','.join(WEATHER.variables)}&start_date=2024-03-01&end_date=2024-03-02"
    )


@pytest.mark.parametrize(
    ("outcomes", "expected", "unused"),
    [
        ([TimeoutError(), (503, "busy"), (200, "data")], "data", 0),
        ([(400, "bad request"), (200, "data")], "bad request", 1),
        (
            [(429, "slow down"), ConnectionResetError(), TimeoutError(), (200, "")],
            "slow down",
            1,
        ),
        ([TimeoutError()] * 3, None, 0),
    ],
)
def test_retries_only_transient_failures(outcomes, expected, unused):
    service, remaining = make_scripted_service(*outcomes)
    assert (service.get("url"), len(remaining)) == (expected, unused)


def test_http_get_returns_error_response_body(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 502, "Bad Gateway", {}, io.BytesIO(b"caf\xc3\xa9 \xff"))

    monkeypatch.setattr(fetch, "urlopen", raise_http_error)
    assert fetch.http_get("https://air.invalid/", 1) == (502, "café �")


def test_create_run_defaults_to_today_and_rejects_empty_range(lake):
    date_before = datetime.now(UTC).date()
    run = landing.create_run(lake)
    assert date_before <= run.start_date == run.end_date <= datetime.now(UTC).date()
    with pytest.raises(ValueError, match="holds no day"):
        landing.create_run(lake, RUN.end_date, RUN.start_date)


def test_adding_default_locations_is_idempotent(lake):
    landing.add_locations(lake)
    landing.add_locations(lake)
    states, capitals = zip(
        *sorted_tuples(lake.table(LOCATIONS).read(), "state", "capital")
    )
    assert (len(states), len(set(states)), len(set(capitals))) == (32, 32, 31)


@pytest.mark.parametrize("line", ["A,Twice,1,2", "B,,1,2", "B,Beyond,91,2"])
def test_invalid_row_rejects_entire_location_file(lake, tmp_path, line):
    csv_path = tmp_path / "places.csv"
    csv_path.write_text(f"state,capital,latitude,longitude\nA,Sound,1,2\n{line}\n")
    with pytest.raises(ValueError, match="each place needs"):
        landing.add_locations(lake, str(csv_path))
    assert lake.table(LOCATIONS).read().isEmpty()
