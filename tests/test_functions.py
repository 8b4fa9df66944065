"""Tests for column expressions: timestamps, bands, scores, keys and aggregates."""

import re
from contextlib import suppress
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from hashlib import sha256
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, mode, sequence, when

from hazelake.feeds import AIR, WEATHER
from hazelake.functions import clock, health
from hazelake.functions.aggregates import most_frequent
from hazelake.functions.bands import Bands
from hazelake.functions.geo import grid_cell
from hazelake.functions.numeric import ScoreTerm, round_half_up
from hazelake.functions.vectors import array_scan
from hazelake.operators.enrichment import filter_alerts, enrich
from tests.awkward import BAD_TIMES
from tests.building import at
from tests.comparing import to_arrow_table, sorted_tuples


def evaluate(spark, expression, values, data_type="double"):
    """Evaluate an expression on column ``x`` for each value and return the results."""
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return to_arrow_table(df.select(expression)).column(0).to_pylist()


def test_valid_timestamps_are_parsed_as_utc(spark):
    # The second timestamp falls in the daylight saving gap of the session time zone.
    strings = [
        "2024-02-29T23:59",
        "2024-03-10T02:30",
        "1969-12-31T23:00",
        "0001-01-01T00:00",
    ]
    assert evaluate(spark, clock.parse_minute("x"), strings, "string") == list(
        map(at, strings)
    )
    assert evaluate(spark, clock.parse_day("x"), ["2024-02-29"], "string") == [
        date(2024, 2, 29)
    ]


@pytest.mark.parametrize(
    ("feed", "parse", "year_zero"),
    [
        (AIR, clock.parse_minute, "0000-01-01T00:00"),
        (WEATHER, clock.parse_day, "0000-01-01"),
    ],
)
def test_invalid_time_strings_parse_to_null(spark, feed, parse, year_zero):
    assert set(
        evaluate(spark, parse("x"), [*BAD_TIMES[feed], year_zero], "string")
    ) == {None}


def test_whole_hour_fast_path_rejects_malformed_timestamps(spark):
    year_variants = ("".join(year) + "-01-10" for year in product("02+- T:", repeat=4))
    day_variants = (
        "2024-" + "".join(suffix) for suffix in product("013- T:.", repeat=5)
    )
    strings = [f"{day}T05:00" for day in (*year_variants, *day_variants)]

    def parse(text):
        with suppress(ValueError):
            return at(text) if re.match(r"\d{4}-\d\d-\d\dT", text) else None

    assert evaluate(spark, clock.parse_minute("x"), strings, "string") == list(
        map(parse, strings)
    )


def test_calendar_arithmetic_uses_utc_before_and_after_epoch(spark):
    ts = clock.parse_minute("x")
    strings = ["1969-12-31T23:45", "2024-01-01T00:10"]
    cases = [
        (clock.to_utc_date(ts), [date(1969, 12, 31), date(2024, 1, 1)]),
        (clock.day_start(clock.to_utc_date(ts)), [at("1969-12-31"), at("2024-01-01")]),
        (
            clock.from_epoch_hour(clock.to_epoch_hour(ts)),
            [at("1969-12-31T23:00"), at("2024-01-01")],
        ),
        (clock.hour_of_day(ts), [23, 0]),
        (clock.minute_of_hour(ts), [45, 10]),
        (clock.hour_bit(ts), [2**23, 1]),
        (clock.format_timestamp(ts), ["1969-12-31 23:45:00", "2024-01-01 00:10:00"]),
    ]
    for expression, expected in cases:
        assert evaluate(spark, expression, strings, "string") == expected


@pytest.mark.parametrize(
    ("bands", "expected"),
    [
        (
            health.DANGER_LEVEL,
            {
                "Safe": [None],
                "Moderate": [-1.0, 100.0],
                "Unhealthy for Sensitive ": [100.01, 150.0],
                "Unhealthy": [150.01, 200.0],
                "Very Unhealthy": [200.01, 300.0],
                "Hazardous": [300.01, float("nan")],
            },
        ),
        (
            health.RISK_LEVEL,
            {
                "Low": [-1.0, 19.99],
                "Moderate": [20.0, 39.99],
                "High": [40.0, 59.99],
                "Very High": [60.0, 79.99],
                "Critical": [80.0, None, float("nan")],
            },
        ),
        (
            health.RECOMMENDATION,
            {
                "Safe": [49.99],
                "Moderate": [50.0, 99.99],
                "Avoid prolonged outdoor exposure": [100.0, 199.99],
                "Stay indore": [200.0, None],
            },
        ),
        (
            health.GEO_RISK_ZONE,
            {
                "Safe": [49.99],
                "Yellow": [50.0, 99.99],
                "Orange": [100.0],
                "Red": [200.0, None],
            },
        ),
        (health.ZONE_OR_UNKNOWN, {"Red": [200.0], "Unknown": [None]}),
    ],
)
def test_published_bands_classify_boundary_values(spark, bands, expected):
    labels, values = zip(
        *((label, value) for label in expected for value in expected[label])
    )
    assert evaluate(spark, bands.classify("x"), values) == list(labels)


def test_health_effect_descriptions_match_published_text(spark):
    values = [100.0, 150.0, 200.0, 300.0, 301.0, None]
    descriptions = evaluate(spark, health.DISEASES.classify("x"), values)
    assert descriptions.pop() == "No diseases"
    assert [
        (len(text), sha256(text.encode()).hexdigest()[:12]) for text in descriptions
    ] == [
        (147, "09c2920b64ba"),
        (266, "0b5b40a349e4"),
        (380, "45678a2a973d"),
        (365, "643823e0bc34"),
        (273, "be07f66a4027"),
    ]


def test_band_thresholds_must_be_strictly_increasing():
    with pytest.raises(ValueError, match="rise"):
        Bands(((2, "a"), (2, "b")), above="c", missing="d")


def test_round_half_up_uses_shortest_decimal_representation(spark):
    ties = np.arange(-20_001, 20_001, 2) / 200
    near_ties = [np.nextafter(ties, -np.inf), ties, np.nextafter(ties, np.inf)]
    samples = np.random.default_rng(1).normal(size=5000) * np.logspace(-4, 15, 5000)
    values = np.concatenate(
        [*near_ties, samples, [0.0, -0.001, 1.005, 999999999999.995, 1e20]]
    )
    df = spark.createDataFrame(pd.DataFrame({"x": values}))
    for value, actual, builtin in df.select(
        "x", round_half_up("x", 2), F.round("x", 2)
    ).collect():
        assert actual == float(
            Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        assert repr(actual) == repr(builtin)


SCORED_SCHEMA = "aqi double, pm25 double, pm10 double, co double, no2 double"


def test_risk_score_is_unclamped_and_propagates_nulls(spark):
    rows = [
        (40.0, 12.0, 20.0, 200.0, 10.0),
        (1000.0, 600.0, 1000.0, 4000.0, 800.0),
        (-5.0, 0.0, 0.0, 0.0, 0.0),
        (40.0, 12.0, 20.0, 200.0, None),
    ]
    scores_df = spark.createDataFrame(rows, SCORED_SCHEMA).select(health.risk_score())
    assert sorted_tuples(scores_df) == [(-0.35,), (6.15,), (200.0,), (None,)]


def test_enrich_accepts_custom_weights_and_missing_value_label(spark):
    df = spark.createDataFrame([(None, 30.0, None, None, None)], SCORED_SCHEMA)
    columns = ["risk_score", "risk_level", "danger_level", "geo_risk_zone"]
    assert sorted_tuples(enrich(df), *columns) == [(None, "Critical", "Safe", "Red")]
    custom_df = enrich(df, terms=[ScoreTerm("pm25", 60, 1.0)], missing="Unknown")
    assert sorted_tuples(custom_df, *columns) == [(50.0, "High", "Unknown", "Unknown")]


def test_alerts_require_either_value_strictly_above_threshold(spark):
    normal_rows = [(300.0, 60.0), (None, 60.0), (None, None)]
    alert_rows = [(300.0, 60.01), (300.1, None), (None, 61.0)]
    df = spark.createDataFrame(
        normal_rows + alert_rows, "aqi double, risk_score double"
    )
    assert sorted_tuples(filter_alerts(df)) == alert_rows


def test_most_frequent_matches_deterministic_mode(spark):
    pairs = [
        (1, "b"),
        (1, "b"),
        (1, "a"),
        (2, "c"),
        (2, "b"),
        (2, None),
        (2, None),
        (3, None),
    ]
    modes_df = (
        spark.createDataFrame(pairs, "key int, label string")
        .groupBy("key")
        .agg(most_frequent("label", "cba"), mode("label", deterministic=True))
    )
    assert sorted_tuples(modes_df) == [(1, "b", "b"), (2, "b", "b"), (3, None, None)]


def test_grid_cell_floors_negative_coordinates(spark):
    df = spark.createDataFrame(
        [(-0.01, -0.25), (0.24, 0.25)], ["latitude", "longitude"]
    )
    assert sorted_tuples(df.select(*grid_cell())) == [(-1, -1), (0, 1)]


def test_array_scan_carries_accumulator_across_chunks(spark):
    def add_odd(acc, x):
        return when(x % 2 == 1, coalesce(acc, lit(0)) + x)

    totals_df = spark.range(1).select(
        array_scan(sequence(lit(0), lit(600)), add_odd, "int")
    )
    assert totals_df.first()[0] == [n**2 for n in range(1, 301)]
