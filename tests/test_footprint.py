"""Tests for the shuffle, state and disk footprint of the jobs. All test data is synthetic."""

import json
import re
import time
from pathlib import Path

import pytest
from hazelake.plans import star
from hazelake.queries import named_queries
from hazelake.reports.guidelines import daily_exposure
from hazelake.sources.bronze import read_readings
from hazelake.sources.tables import Table, TableSpec
from hazelake.streaming import alerts
from tests.building import hours_from, reading, weather
from tests.comparing import sorted_tuples


@pytest.fixture
def new_shuffle_files(spark):
    dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def get_leftover_files():
        # Spark deletes shuffle files on a background thread, so wait for the cleanup.
        deadline = time.monotonic() + 3
        while list_shuffle_files() - initial_files and time.monotonic() < deadline:
            time.sleep(0.1)
        return list_shuffle_files() - initial_files

    initial_files = list_shuffle_files()
    return get_leftover_files


def test_completed_stream_leaves_no_shuffle_files(inputs, lake, new_shuffle_files):
    inputs.readings(reading("2024-01-01T05:00"), reading("2024-01-02T05:00"))
    query = alerts.raise_silence_alarms(lake)
    assert not new_shuffle_files() and query.recentProgress


def test_completed_write_leaves_no_shuffle_files(spark, lake, new_shuffle_files):
    table = lake.table(TableSpec("numbers", "id bigint"))
    initial_conf = spark.conf.getAll
    table.append(spark.range(100).repartition(3))
    assert not new_shuffle_files()
    assert table.read().count() == 100 and spark.conf.getAll == initial_conf


@pytest.fixture
def shuffles(capsys):
    def count_shuffles(df):
        df.explain()
        return len(re.findall(r"\bExchange ", capsys.readouterr().out))

    return count_shuffles


def test_same_day_weather_join_shuffles_each_feed_once(spark, inputs, shuffles):
    assert shuffles(named_queries()["environment_same_day"](spark, inputs.folder)) == 2


def test_duplicates_and_versions_are_counted_across_files_in_one_shuffle(
    spark, inputs, shuffles
):
    for values in ([1.0, 1.0, None], [1.0, 2.0, None]):
        inputs.readings(*(reading("2024-01-01T05:00", aqi=value) for value in values))
    latest_df = named_queries()["air_latest_readings"](spark, inputs.folder)
    assert shuffles(latest_df) == 1
    assert sorted_tuples(latest_df, "aqi", "copies", "versions") == [(2.0, 6, 3)]


@pytest.fixture
def most_rows_shuffled(capsys):
    def get_max_shuffle_rows(df):
        df.collect()
        df.explain("formatted")
        counts = re.findall(
            r"ShuffleQueryStage.*rowCount=([^)]+)\)", capsys.readouterr().out
        )
        return max(map(float, counts))

    return get_max_shuffle_rows


def test_rolling_ozone_means_span_previous_day_in_one_shuffle(spark, inputs, shuffles):
    hours = hours_from("1969-12-28T00:00", 8 * 24)
    inputs.readings(
        *(reading(hour, o3=80.0 if "T17" in hour else 0.0) for hour in hours)
    )
    inputs.readings(*(reading(hour, o3=24.0) for hour in hours[24::24] * 2))
    daily_df = daily_exposure(read_readings(spark, inputs.folder))
    assert shuffles(daily_df) == 1
    assert [ozone for _, ozone in sorted_tuples(daily_df, "date", "o3")] == [10.0] + [
        12.0
    ] * 7


@pytest.fixture
def shuffles_of_writes(shuffles, monkeypatch):
    writes, original_save = [], Table.save

    def save_spy(table, df, mode):
        writes.append((table.spec, df))
        original_save(table, df, mode)

    monkeypatch.setattr(Table, "save", save_spy)
    return lambda target_spec: [
        shuffles(df) for spec, df in writes if spec == target_spec
    ]


def test_fact_table_write_shuffles_each_feed_once(lake, shuffles_of_writes):
    star.build_star(lake)
    assert shuffles_of_writes(star.STAR_FACT) == [2]
