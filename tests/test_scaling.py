"""Tests for cost drivers at scale: query plan shape and the effect of duplicate rows."""

import re

import pytest
from pyspark.sql.functions import isnotnull

from hazelake.feeds import AIR
from hazelake.plans import silver, star
from hazelake.queries import named_queries
from hazelake.sources import tables
from hazelake.sources.lake import Lake
from hazelake.sources.schemas import BAND_RULES, GOLD_ENVIRONMENT, SILVER
from tests.building import InputTables, at, hours_from, reading, weather
from tests.comparing import assert_same_rows, sorted_tuples

COPIES = 5000


@pytest.fixture
def plan(capsys):
    def get_plan_text(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan_text


def steps(plan_text, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}$", plan_text, re.MULTILINE))


def parse_shuffle_row_counts(plan_text):
    return map(float, re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)\)", plan_text))


def parse_read_columns(plan_text):
    return set(
        re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan_text)[1])
    )


@pytest.fixture
def environment(lake):
    table = lake.table(GOLD_ENVIRONMENT)
    table.append(table.empty())
    return table.read()


def test_timestamp_is_parsed_once_and_unused_columns_are_pruned(spark, plan, inputs):
    plan_text = plan(named_queries()["health_advisories"](spark, inputs.folder))
    assert plan_text.count("RLIKE") == 1
    assert parse_read_columns(plan_text) == {"state", "capital", "timestamp", "aqi"}


def test_overlapping_rules_match_without_higher_order_functions(spark, plan, inputs):
    bands = [
        (20.0, False, "low"),
        (10.0, True, "none"),
        (20.0, True, "on"),
        (30.0, True, "high"),
    ]
    rules = ((i, "made up", "aqi", *rule) for i, rule in enumerate(bands))
    inputs.add(BAND_RULES, (dict(zip(BAND_RULES.columns, rule)) for rule in rules))
    values = [5.0, 10.0, 20.0, 30.0, 31.0, float("nan"), None]
    inputs.readings(*(reading(None, aqi=value) for value in values))
    counts = named_queries()["classify_by_rules"](spark, inputs.folder)
    assert dict(sorted_tuples(counts, "label", "readings")) == {
        "low": 2,
        "on": 1,
        "high": 1,
        None: 3,
    }
    assert "lambdafunction" not in plan(counts)


def test_persisted_star_schema_is_queried_without_reading_bronze(spark, awkward_dir):
    lake = Lake.trial(spark, awkward_dir)
    with pytest.raises(FileNotFoundError, match="build_star"):
        star.compare_weekends(lake)
    star.build_star(lake)
    report_df = star.compare_weekends(lake)
    assert not any("bronze_" in file for file in report_df.inputFiles())
    assert_same_rows(report_df, star.star_join_report(spark, awkward_dir))


def test_backlog_is_processed_in_micro_batches(inputs, lake, monkeypatch):
    monkeypatch.setattr(tables, "PORTION_BYTES", 1)
    inputs.readings(reading("2024-02-01T00:00")).readings(reading("2024-01-01T00:00"))
    batches = silver.type_feed(lake, AIR).recentProgress
    assert [batch.numInputRows for batch in batches if batch.numInputRows] == [1, 1]
    assert lake.table(SILVER[AIR]).read().filter(isnotnull("timestamp")).count() == 2


@pytest.fixture(scope="module")
def copies_dir(tmp_path_factory):
    inputs = InputTables(tmp_path_factory.mktemp("copies"))
    low_aqi_hours = enumerate(hours_from("2023-12-31T00:00", 24))
    inputs.readings(*(reading(time, aqi=float(hour)) for hour, time in low_aqi_hours))
    inputs.readings(*[reading("2024-01-01T00:00", aqi=400.0)] * COPIES)
    return inputs.weather(*[weather("2024-01-01")] * COPIES).folder
