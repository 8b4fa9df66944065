"""Tests for reports that cannot be defined in SQL: sketches, sampling and smog events."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from hazelake.reports.capitals import approx_monthly_percentiles
from hazelake.reports.episodes import smog_events
from hazelake.reports.zones import approx_distinct_coverage, dashboard_sample
from tests.brute_force import flood_fill_components
from tests.comparing import select, to_arrow_table, sorted_tuples


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    exact_df = select(
        data_dir,
        """SELECT capital, year, month, measure, list(value ORDER BY value)
        FROM valid_air UNPIVOT (value FOR measure IN (aqi, pm25, pm10, co, no2, so2, o3))
        GROUP BY ALL""",
    )
    groups = {tuple(key): values for *key, values in exact_df.itertuples(index=False)}
    for *key, count, p50, p90, p98 in sorted_tuples(
        approx_monthly_percentiles(spark, data_dir)
    ):
        values = groups.pop(tuple(key))
        assert count == len(values)
        assert p50 <= p90 <= p98
        for quantile, estimate in ((0.5, p50), (0.9, p90), (0.98, p98)):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count), count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
    assert not groups


def test_distinct_count_error_is_within_five_percent(spark, data_dir):
    exact_df = select(
        data_dir,
        """SELECT level, period_start, geo_risk_zone, count(*),
            count(DISTINCT (state, capital)), count(DISTINCT (state, capital, timestamp))
        FROM (
            SELECT *, unnest(['day', 'month', 'all']) AS level,
                unnest([date, date_trunc('month', date)::DATE, NULL]) AS period_start
            FROM indexed_air
        )
        GROUP BY ALL ORDER BY ALL""",
    )
    estimates = sorted_tuples(approx_distinct_coverage(spark, data_dir))
    for estimate, expected in zip(
        estimates, exact_df.itertuples(index=False), strict=True
    ):
        assert estimate[:4] == expected[:4]
        assert estimate[4:] == pytest.approx(expected[4:], rel=0.05, abs=2)


def test_stratified_sample_is_representative_of_each_zone(spark, data_dir):
    columns = ["state", "capital", "timestamp", "aqi", "pm25", "geo_risk_zone"]
    population_df = select(data_dir, f"SELECT {', '.join(columns)} FROM indexed_air")
    sample_df = to_arrow_table(dashboard_sample(spark, data_dir)).to_pandas()

    def count_row_occurrences(df):
        return Counter(df[columns].fillna({"pm25": math.inf}).itertuples(index=False))

    assert count_row_occurrences(sample_df) <= count_row_occurrences(population_df)
    for zone, zone_df in population_df.groupby("geo_risk_zone"):
        zone_sample_df = sample_df[sample_df.geo_risk_zone == zone]
        assert len(zone_sample_df) == min(len(zone_df), 1000)
        assert np.allclose(zone_sample_df.weight, len(zone_df) / len(zone_sample_df))
        for column in ("aqi", "timestamp"):
            standard_error = zone_df[column].std() / math.sqrt(len(zone_sample_df))
            assert (
                abs(zone_sample_df[column].mean() - zone_df[column].mean())
                <= 5 * standard_error
            )


def test_smog_events_match_flood_fill_reference(spark, data_dir):
    polluted_df = select(
        data_dir,
        "SELECT date, cell_row, cell_col FROM indexed_air GROUP BY ALL HAVING avg(aqi) >= 100",
    )

    def iter_neighbours(cell):
        day, row, col = cell
        for step in (-1, 1):
            yield day + timedelta(step), row, col
            yield day, row + step, col
            yield day, row, col + step

    events = defaultdict(list)
    for cell, first_cell in flood_fill_components(
        set(map(tuple, polluted_df.values)), iter_neighbours
    ).items():
        events[first_cell].append(cell)
    assert sorted_tuples(smog_events(spark, data_dir)) == sorted(
        (*cell, *first_cell, len(cells), max(cells)[0])
        for first_cell, cells in events.items()
        for cell in cells
    )
