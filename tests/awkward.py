"""Small input tables covering the edge cases that the feeds can produce.

All data is synthetic. The invalid time strings and malformed response bodies are intentional.
"""

from datetime import date, timedelta
from random import Random

from hazelake.feeds import AIR, WEATHER, Feed
from hazelake.sources.schemas import BAND_RULES, INGEST_RUNS, LOCATIONS
from tests.building import (
    InputTables,
    at,
    body,
    hours_from,
    place,
    reading,
    response,
    weather,
)

PLACES = [
    place("Alder", "Twinton", 0.1, -0.1),
    place("alder ", "Twinton", 0.1, -0.1),
    place("Émber & 'Co', \"Ltd\"", "Twinton", -0.1, -0.1),
    place("Cedar", "Caf\u00e9", 0.25, 0.0),
    place("Cypress", "Cafe\u0301", 0.0, 0.0),
    place("Dateline East", "\U0001f3d4 Peak", 40.0, 179.95),
    place("Dateline West", "～ Wave", 40.0, -180.0),
    place("Pole", "x" * 300, 90.0, 10.0),
    place("Pole Rim", "", 89.9, -170.0),
    *(
        place(f"Plain {index}", f"Town {index}", 12.0, 12.0 + index / 9)
        for index in range(5)
    ),
]
STATES_WITHOUT_WEATHER = ("alder ", "Dateline West", "Pole")

# The dates span a year boundary, the cutoff used by the restart tests and a leap day.
DAYS = [
    start_date + timedelta(offset)
    for start_date, n_days in (
        (date(2023, 12, 30), 4),
        (date(2024, 1, 28), 10),
        (date(2024, 2, 27), 4),
    )
    for offset in range(n_days)
]

BAD_TIMES = {
    AIR: [
        *(None, "", "n/a", "2024-01-30", "2024-01-30T05:00:00", "2024-01-30T05:00Z"),
        *(
            "2024-01-30 05:00",
            "2024-01-30t05:00",
            " 2024-01-30T05:00",
            "2024-01-30T05:00\n",
        ),
        *(
            "2024-1-30T05:00",
            "+2024-01-30T05:00",
            "٢٠٢٤-01-30T05:00",
            "2024-02-30T00:00",
        ),
        *(
            "2023-02-29T00:00",
            "2024-13-01T00:00",
            "2024-01-30T24:00",
            "2024-01-30T05:60",
        ),
        *(
            "02024-1-30T05:00",
            "2024-1-30 T05:00",
            " 2024-1-30T05:00",
            "-024-01-30T05:00",
        ),
        *("2024-001-3T05:00", "2024-1-3T5T05:00", "T024-01-30T05:00"),
    ],
    WEATHER: [
        *(
            None,
            "",
            "20240130",
            "30/01/2024",
            "2024-1-30",
            "2024-01-30 ",
            "2024-01-30\n",
        ),
        *(
            "2024-01-30T00:00",
            "2024-02-30",
            "2024-00-10",
            "2024-01-00",
            "2024",
            "today",
        ),
    ],
}
BAND_EDGES = [-3.0, 0.0, 49.9, 50.0, 100.0, 100.1, 150.0, 200.0, 300.0, 300.5, 900.0]

RULES = [
    (5, "plain", "aqi", 50.0, False, "low"),
    (6, "plain", "aqi", 100.0, True, "middle"),
    (7, "plain", "aqi", None, False, "high"),
    (8, "plain", "aqi", 1000.0, True, "never reached"),
    (4, "tangled", "aqi", 100.0, True, "exactly"),
    (1, "tangled", "aqi", 100.0, False, "twice"),
    (2, "tangled", "aqi", 50.0, True, "shadowed"),
    (9, "tangled", "aqi", 300.0, True, "twice"),
    (10, "tangled", "pm25", 0.0, False, "negative"),
    (11, "tangled", "AQI", None, True, "no such measure"),
    (12, "open", "o3", None, False, "anything"),
]


def write_edge_case_tables(inputs: InputTables) -> InputTables:
    rng = Random(7)
    locations_without_data = [place("Cedar", "Renamed"), place("New", "New")]
    inputs.add(LOCATIONS, [*PLACES[:3], *PLACES[4:-1], *locations_without_data])
    inputs.add(BAND_RULES, (dict(zip(BAND_RULES.columns, rule)) for rule in RULES))
    inputs.add(INGEST_RUNS, (_run(day) for day in [*DAYS[1:], date(2024, 4, 1)]))
    for location in PLACES:
        days = [day for day in DAYS if rng.random() > 0.1]
        inputs.readings(
            *(row for day in days for row in _generate_readings(rng, location, day))
        )
    inputs.weather(
        *(
            row
            for location in PLACES
            for day in DAYS[1:]
            for row in _generate_weather(rng, location, day)
            if location["state"] not in STATES_WITHOUT_WEATHER
        )
    )
    stuck_sensor = place("Stuck", "Stuck", -33.3, -70.6)
    inputs.readings(
        *(
            reading(time, stuck_sensor, aqi=0.1)
            for time in hours_from("2024-01-30T20:00", 30)
        ),
        reading("2024-02-01T02:00", stuck_sensor, aqi=500.0),
        *(
            reading(time, stuck_sensor, aqi=400.0)
            for time in hours_from("2024-02-28T20:00", 15)
        ),
        *(
            reading(time, PLACES[0], **_load_metadata(DAYS[2]))
            for time in BAD_TIMES[AIR]
        ),
        reading("never", place("Timeless", "Timeless")),
        reading(
            "2024-01-29T05:00",
            place("CYPRESS ", " caf\u00e9"),
            **_load_metadata(DAYS[5]),
        ),
    )
    inputs.weather(
        *(
            weather(day, PLACES[0], **_load_metadata(DAYS[2]))
            for day in BAD_TIMES[WEATHER]
        ),
        weather(
            "2024-01-29",
            place("Airless", "Airless", 12.01, 12.0),
            **_load_metadata(DAYS[5]),
        ),
    )
    inputs.responses(AIR, *_generate_responses(AIR, hours_from("2024-03-01T22:00", 4)))
    return inputs.responses(
        WEATHER, *_generate_responses(WEATHER, [f"2024-03-0{n}" for n in (1, 2, 3, 4)])
    )


def _load_metadata(day: date) -> dict:
    return {"run_id": (day - DAYS[0]).days + 2, "ingested_at": at(f"{day}T23:30")}


def _run(day: date) -> dict:
    metadata = _load_metadata(day)
    return {
        **metadata,
        "started_at": metadata["ingested_at"],
        "start_date": day,
        "end_date": day,
    }


def _generate_versions(rng: Random, day: date, sample_measures) -> list[dict]:
    """Generate a possibly late row, sometimes with a duplicate or a same-run or later revision."""
    original = {
        **sample_measures(),
        **_load_metadata(day + timedelta(rng.choice([0] * 12 + [1, 5]))),
    }
    extra_versions = [
        original,
        {**original, **sample_measures()},
        {**sample_measures(), **_load_metadata(day + timedelta(3))},
    ]
    return [original, *(row for row in extra_versions if rng.random() < 0.08)]


def _generate_readings(rng: Random, location: dict, day: date) -> list[dict]:
    mean = rng.choice([30, 70, 130, 280])
    if rng.random() < 0.15:
        location = {**location, "latitude": location["latitude"] - 0.2}

    def sample_measures() -> dict:
        values = {name: round(rng.gauss(mean, mean / 3), 1) for name in AIR.measures}
        if rng.random() < 0.2:
            values["aqi"] = rng.choice(BAND_EDGES)
        return {
            name: None if rng.random() < 0.05 else value
            for name, value in values.items()
        }

    times = [(hour, 0) for hour in range(24) if rng.random() < 0.7]
    times += [(rng.randrange(24), rng.choice([1, 30, 50, 59])) for _ in range(3)]
    null_overrides = dict.fromkeys(AIR.measures) if rng.random() < 0.05 else {}
    return [
        reading(f"{day}T{hour:02}:{minute:02}", location, **values | null_overrides)
        for hour, minute in times
        for values in _generate_versions(rng, day, sample_measures)
    ]


def _generate_weather(rng: Random, location: dict, day: date) -> list[dict]:
    def sample_measures() -> dict:
        null_rate = rng.choice([0.05] * 9 + [1])
        return {
            name: None if rng.random() < null_rate else round(rng.uniform(-2, 30), 1)
            for name in WEATHER.measures
        }

    n_fetches = rng.choice([0, 1, 1, 1, 1, 2])
    versions = [
        values
        for _ in range(n_fetches)
        for values in _generate_versions(rng, day, sample_measures)
    ]
    return [weather(str(day), location, **values) for values in versions]


def _generate_responses(feed: Feed, times: list[str]) -> list[dict]:
    first_var, *_, last_var = feed.variables
    valid_body = body(feed, times)
    bodies = [
        valid_body,
        f"\n {valid_body.replace(', ', ' ,  ')}\t\n",
        body(feed, times, **{first_var: [350.25, None, -1e-2, 1e3]}),
        body(
            feed,
            times,
            **{last_var: [9, 8, 7, 6, 5, 4]},
            dust=[1, None],
            note="text",
            void=None,
        ),
        body(feed, [times[0], None, BAD_TIMES[feed][2], times[0]]),
        body(feed, []),
        *(
            None,
            "",
            " ",
            "<html>502</html>",
            valid_body[:-1],
            valid_body[:40],
            f"{valid_body} x",
            valid_body + valid_body,
        ),
        *(
            "null",
            "7",
            '"text"',
            f"[{valid_body}]",
            '{"error": true}',
            f'{{"{feed.section}": []}}',
        ),
        valid_body.replace(feed.section, feed.section.upper()),
        f'{{"{feed.section}": {{}}}}',
        body(feed, times, without="time"),
        body(feed, times, time=times[0]),
        body(feed, times, without=last_var),
        body(feed, times, **{first_var: None}),
        body(feed, times, **{first_var: 5}),
        body(feed, times, **{last_var: [1, 2, 3]}),
    ]
    locations = [PLACES[0], PLACES[0], PLACES[0], PLACES[2], PLACES[3]]
    rows = [
        response(
            fetch_id,
            text,
            locations[fetch_id % 5],
            fetched_at=at(f"2024-03-0{2 + fetch_id % 2}"),
        )
        for fetch_id, text in enumerate(bodies)
    ]
    return [*rows, rows[2], rows[6], rows[9], rows[9]]
