"""Tests that table maintenance jobs are idempotent and modify only the affected data."""

from datetime import date

import pytest
from hazelake.plans import locations, star
from hazelake.sources.schemas import LOCATIONS
from tests.building import AWAY, HOME, at, place, reading, weather
from tests.comparing import sorted_tuples

LATER_INGESTION = {"ingested_at": at("2024-03-01")}


def list_partition_files(inputs, spec, partition):
    files = {file for file in inputs.files_of(spec) if partition in file}
    assert files
    return files


def test_repeated_location_merge_adds_no_rows(inputs, lake):
    dimension = lake.table(locations.CURRENT_LOCATIONS)
    inputs.readings(reading(None), reading(None, AWAY))
    inputs.add(LOCATIONS, [{**HOME, "latitude": 11.0}, place("Westland", "Clover")])
    for actions in (
        ["updated", "retired", "inserted"],
        ["unchanged", "retired", "unchanged"],
    ):
        locations.merge_location_list(lake)
        assert sorted_tuples(dimension.read(), "state", "latitude", "action") == list(
            zip(["Northland", "Southland", "Westland"], [11, -5, 10], actions)
        )


@pytest.mark.parametrize(
    ("keys", "complaint"), [("a", "b matches 0"), ("abb", "b matches 2")]
)
def test_fact_key_must_match_exactly_one_dimension_row(spark, keys, complaint):
    def make_df(ids):
        return spark.createDataFrame([(key,) for key in ids], "id string")

    star.check_keys(make_df("abb"), make_df("abcc"), "id")
    with pytest.raises(star.ReferentialIntegrityError, match=complaint):
        star.check_keys(make_df("abb"), make_df(keys), "id")


def test_location_dimension_keeps_one_row_when_coordinates_change(inputs, lake):
    moved = {**HOME, "latitude": 12.0}
    inputs.readings(
        reading("2024-01-05T23:00"),
        reading("2024-01-06T00:00", moved, **LATER_INGESTION),
    )
    star.build_star(lake)
    tables = [
        lake.published(spec)
        for spec in (star.STAR_FACT, star.STAR_LOCATION, star.STAR_DATE)
    ]
    assert sorted_tuples(tables[1], "latitude") == [(12,)]
    report_df = star.weekend_report(*tables)
    assert sorted_tuples(report_df, "is_weekend", "fact_rows") == [
        (False, 1),
        (True, 1),
    ]
