"""Tests for the shuffle volume and memory use of large jobs. All test data is synthetic."""

import json
import re

import pytest
from pyspark.sql.functions import col, lit, nullif

from hazelake.feeds import AIR
from hazelake.operators.bundles import bundle_rows, narrow_column_name, unbundle_rows
from hazelake.operators.weather_join import join_with_weather_bundled, join_with_weather
from hazelake.queries import named_queries
from hazelake.sources import tables
from hazelake.sources.bronze import read_readings, read_weather
from hazelake.sources.tables import Table, TableSpec
from hazelake.streaming import alerts
from tests.building import AWAY, at, hours_from, reading, weather
from tests.comparing import assert_same_rows, sorted_tuples


@pytest.fixture
def largest_shuffle(capsys):
    """Provide a function that runs a query and returns its largest shuffle as (bytes, rows).

    The size is measured before compression.
    """

    def measure_largest_shuffle(df):
        df.collect()
        df.explain("formatted")
        stage_pattern = (
            r"ShuffleQueryStage.*sizeInBytes=(\S+) (\w)\w*, rowCount=([^)]+)\)"
        )
        stats = re.findall(stage_pattern, capsys.readouterr().out)
        return max(
            (float(size) * 1024 ** "BKM".index(unit), float(n))
            for size, unit, n in stats
        )

    return measure_largest_shuffle


def test_batch_too_large_to_broadcast_shuffles_few_existing_rows(
    spark, lake, largest_shuffle, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", 100)
    table = lake.table(TableSpec("numbers", "id bigint"))
    nullable_id = nullif(col("id"), lit(19_999)).alias("id")
    table.append(spark.range(20_000).select(nullable_id))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        missing_df = table.missing(spark.range(19_800, 20_200).select(nullable_id))
        assert largest_shuffle(missing_df)[1] < 2000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(row.id for row in missing_df.collect()) == list(range(20_000, 20_200))


def test_narrow_bundle_round_trip_is_lossless(spark):
    typical = [0.0, 0.3, -12.7, 3276.7, None]
    edge_cases = [
        -0.0,
        0.1 + 0.2,
        0.25,
        3276.8,
        -1e308,
        5e-324,
        float("inf"),
        float("nan"),
    ]
    groups = [typical, [None], *([1.5, value, None] for value in edge_cases)]
    input_rows = [(key, value) for key, values in enumerate(groups) for value in values]
    df = spark.createDataFrame(input_rows, "key int, aqi double").coalesce(1)
    bundled_df = bundle_rows(df, ["aqi"], lit(True), narrow=True)
    arrays = {
        row.key: (row.aqi, row[narrow_column_name("aqi")])
        for row in bundled_df.collect()
    }
    assert arrays[0] == ([], [0, 3, -127, 32767, None])
    restored_rows = map(tuple, unbundle_rows(bundled_df, ["aqi"]).collect())
    assert sorted(map(repr, restored_rows)) == sorted(map(repr, input_rows))


@pytest.mark.parametrize("closed", [True, False])
def test_bundled_weather_join_matches_unbundled_join(spark, inputs, closed):
    times = [
        *hours_from("1969-12-30T00:00", 4 * 24),
        "1970-01-01T00:01",
        "1969-12-31T23:59",
        None,
    ]
    inputs.readings(
        *(reading(time, aqi=i / 2, o3=None) for i, time in enumerate(times))
    )
    inputs.readings(*(reading(time, AWAY, co=1 / 3) for time in times[:30] * 2))
    inputs.weather(*map(weather, ["1969-12-31", "1969-12-31", "1970-01-01"]))
    feeds = read_readings(spark, inputs.folder), read_weather(spark, inputs.folder)
    assert_same_rows(
        join_with_weather_bundled(*feeds, closed, ["run_id"]),
        join_with_weather(*feeds, closed, carry=["run_id"]),
    )


@pytest.fixture
def ten_days(inputs):
    """Return a directory with ten full days for one location, half ingested before February."""
    hours = hours_from("2024-01-27T00:00", 10 * 24)
    indexed = enumerate(hours)
    inputs.readings(
        *(reading(hour, aqi=2.0 * n, ingested_at=at(hour[:10])) for n, hour in indexed)
    )
    return inputs.weather(*(weather(hour[:10]) for hour in hours[::24])).folder


@pytest.fixture
def rows_shuffled_for(spark, ten_days, largest_shuffle, monkeypatch):
    """Provide a function that runs a named query and measures its writes to one table.

    It returns the query result and the row count of the largest shuffle in each write.
    """
    writes, original_save = [], Table.save

    def save_spy(table, df, mode):
        writes.append((table.spec, df))
        original_save(table, df, mode)

    def run_and_measure(query_name, target_spec):
        result_df = named_queries()[query_name](spark, ten_days)
        return result_df, [
            largest_shuffle(df)[1] for spec, df in writes if spec == target_spec
        ]

    monkeypatch.setattr(Table, "save", save_spy)
    return run_and_measure


def test_only_session_boundaries_are_sorted_and_sessions_merge_across_files(
    spark, inputs, lake
):
    hours = hours_from("2024-01-01T00:00", 300)
    inputs.readings(
        *map(reading, [*hours[102:200], *hours[:100], *hours[203:250], hours[299]])
    )
    bounds = alerts._session_boundaries(
        read_readings(spark, inputs.folder), alerts.SILENCE_TIMEOUT
    )
    assert bounds.count() == 3 * 2
    inputs.readings(
        *map(reading, [hours[50], hours[50], hours[252], "2024-01-11T15:01"])
    )
    alerts.raise_silence_alarms(lake)
    sessions_df = lake.table(alerts.SILENCE_ALARMS).read()
    assert sorted(
        sorted_tuples(sessions_df, "first_seen", "last_seen", "readings")
    ) == [
        (at(hours[0]), at(hours[199]), 200),
        (at(hours[203]), at(hours[252]), 48),
        (at("2024-01-11T15:01"), at("2024-01-11T15:01"), 1),
    ]


def test_latest_readings_shuffle_is_smaller_than_raw_doubles(
    spark, ten_days, largest_shuffle
):
    hourly_df = named_queries()["environment_same_day"](spark, ten_days)
    assert largest_shuffle(hourly_df)[0] < 240 * len(AIR.measures) * 8
    assert sorted(row.aqi for row in hourly_df.collect()) == list(range(0, 480, 2))
