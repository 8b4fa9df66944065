"""Tests for the stream-stream join across runs, against a pure Python reference implementation."""

import json
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, count_distinct, lit, when

from hazelake.feeds import LOCATION
from hazelake.operators.skew import (
    SALTS_PER_SHARE,
    find_skewed_groups,
    salt_join_inputs,
)
from hazelake.operators.weather_join import join_with_weather
from hazelake.plans.silver import type_feed
from hazelake.sources.bronze import read_readings, read_weather
from hazelake.streaming.runner import WATERMARK_DELAY
from tests.building import AWAY, HOME, at, reading, weather
from tests.comparing import assert_same_rows, sorted_tuples

DAY = timedelta(days=1)
NEW_YEAR = at("2024-01-01")


def generate_batch(rng, air_days, weather_days):
    """Generate the given days of (location, time) events per feed; many are late or duplicates."""
    days = [NEW_YEAR + i * DAY for i in range(max(air_days, weather_days))]
    offsets = [
        timedelta(minutes=minutes) for minutes in (0, 0, 1, 720, 1429, 1430, 1431)
    ]
    sites = [HOME, HOME, HOME, AWAY]
    readings = [
        (rng.choice(sites), day + offset)
        for day in days[:air_days]
        for offset in offsets
    ]
    sampled_days = [day for day in days[:weather_days] * 2 if rng.random() < 0.6]
    return readings, [
        (rng.choice(sites), day) for day in (*sampled_days, days[weather_days - 1])
    ]


def expected_pairs(batches):
    watermark, buffers = datetime.min, ([], [])
    for batch in batches:
        for rows, events in zip(buffers, batch):
            rows += [
                (location["state"], time)
                for location, time in events
                if time > watermark
            ]
        watermark = (
            min(max(time for _, time in rows) for rows in buffers) - WATERMARK_DELAY
        )

    pairs = Counter()
    for state, time in buffers[0]:
        days = [
            day.date()
            for key, day in buffers[1]
            if key == state and day <= time <= day + DAY
        ]
        pairs.update((state, time, day) for day in days or [None] * (time < watermark))
    return pairs


def test_salting_splits_skewed_key_and_preserves_join_result(spark):
    state = (
        when(col("id") < 600, -1)
        .otherwise(col("id") % 50)
        .cast("string")
        .alias("state")
    )
    fact_df = spark.range(1000).select("id", state, lit("Shared").alias("capital"))
    dim_df = fact_df.select(*LOCATION).distinct()
    skewed_groups = find_skewed_groups(fact_df, LOCATION, min_rows=200)
    assert list(skewed_groups.values()) == [3]

    left, right = salt_join_inputs(fact_df, dim_df, LOCATION, skewed_groups, "lane")
    salts_df = (
        left.groupBy("state")
        .agg(count_distinct("lane").alias("lanes"))
        .filter("lanes > 1")
    )
    assert sorted_tuples(salts_df) == [("-1", 3 * SALTS_PER_SHARE)]
    assert_same_rows(
        left.join(right, [*LOCATION, "lane"]).select(fact_df.columns), fact_df
    )


@pytest.mark.parametrize("closed", [True, False])
def test_salted_weather_join_preserves_unmatched_readings(spark, inputs, closed):
    times = [
        f"2024-01-0{day}T{hour}:00" for day in range(1, 7) for hour in ("00", "12")
    ]
    inputs.readings(
        *(reading(time, location) for time in times for location in (HOME, AWAY))
    )
    inputs.weather(*(weather("2024-01-02", max_temp_c=i % 7) for i in range(300)))
    inputs.weather(weather("2024-01-04"), weather("2024-01-04", AWAY), weather(None))
    feeds = read_readings(spark, inputs.folder), read_weather(spark, inputs.folder)
    unsalted_df = join_with_weather(*feeds, closed)
    assert_same_rows(join_with_weather(*feeds, closed, min_heavy_rows=10), unsalted_df)
