"""Tests for nightly runs: lake layers, retries, incremental reports, repairs and compaction."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from hazelake.feeds import WEATHER
from hazelake.plans import compaction, silver
from hazelake.sources import schemas
from hazelake.sources.lake import Lake
from hazelake.sources.tables import Table
from tests.building import at, reading, weather
from tests.comparing import select


def test_strict_parsing_reports_invalid_value_and_writes_no_rows(inputs, lake):
    inputs.weather(weather("2024-01-01"), weather(None)).weather(weather("2024-02-30"))
    with pytest.raises(
        StreamingQueryException, match="invalid weather time '2024-02-30'"
    ):
        silver.type_feed(lake, WEATHER, strict=True)
    assert lake.table(schemas.SILVER[WEATHER]).read().isEmpty()


@pytest.mark.parametrize("target", [compaction.TARGET_FILE_BYTES, 40_000])
def test_compacts_all_monthly_partitions_except_latest(spark, small_dir, target):
    months = (
        compaction.gold_compaction(spark, small_dir, target)
        .toPandas()
        .sort_values("month_start")
    )
    expected = select(
        small_dir,
        """SELECT count(*) AS row_count, count(*) - count(date) AS unpaired_rows,
            count(DISTINCT (state, capital, timestamp)) AS location_hours, avg(aqi) AS avg_aqi,
            avg(risk_score) AS avg_risk_score
        FROM environment GROUP BY date_trunc('month', timestamp) ORDER BY min(timestamp)""",
    )
    assert months[expected.columns].to_numpy() == pytest.approx(expected.to_numpy())
    *compacted_months, latest = months.itertuples()
    assert not latest.compacted and latest.files_after == latest.files_before > 1
    for month in compacted_months:
        assert month.compacted and month.files_after <= month.files_before
        assert (
            month.bytes_after / (2 * target)
            <= month.files_after
            <= 1 + 2 * month.bytes_after / target
        )


def test_compaction_does_not_shuffle_merged_files_or_labels(
    spark, inputs, monkeypatch, capsys
):
    times = ["2024-01-01T05:00", "2024-02-01T05:00"]
    inputs.readings(
        *(reading(time, run_id=run_id) for time in times for run_id in (1, 2, 3))
    )
    plans, original_save = [], Table.save

    def save_spy(table, df, mode, **options):
        df.explain()
        plans.append(capsys.readouterr().out)
        original_save(table, df, mode, **options)

    monkeypatch.setattr(Table, "save", save_spy)
    compaction.gold_compaction(spark, inputs.folder)
    append_plan, *compaction_plans = plans
    assert "Mild cough" not in append_plan.partition("Exchange")[2]
    assert "ShuffledHashJoin" in append_plan and "Sort" not in append_plan
    assert ["Exchange" in plan for plan in compaction_plans] == [False, False]
