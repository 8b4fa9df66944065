"""Tests for the command-line interface."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from hazelake import cli
from hazelake.sources.schemas import LOCATIONS, QUARANTINE
from tests.building import HOME, reading
from tests.comparing import sorted_tuples


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


@pytest.mark.parametrize(
    "words", ["reload_days lake --first 2024-01-01", "process lake --lateness 5"]
)
def test_rejects_missing_option_or_duration_unit(words):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["job", *words.split()])


def test_query_result_is_printed_or_written_to_parquet(inputs, tmp_path, capsys):
    inputs.readings(reading("2024-01-01T05:00"))
    cli.main(["query", "health_advisories", inputs.folder])
    assert HOME["state"] in capsys.readouterr().out
    cli.main(
        [
            "query",
            "health_advisories",
            inputs.folder,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert pq.read_table(tmp_path / "result").num_rows == 1


def test_update_succeeds_on_new_lake_when_apis_are_unreachable(spark, tmp_path, capsys):
    lake_dir = str(tmp_path / "new")
    locations_csv = tmp_path / "places.csv"
    locations_csv.write_text(
        'state,capital,latitude,longitude\nNorth,"Aster, ""Old""",1.5,2\n'
    )
    cli.main(["job", "add_locations", lake_dir, "--csv", str(locations_csv)])
    # This URL scheme has no handler, so each request fails without attempting a connection.
    cli.main(
        [
            "job",
            "update",
            lake_dir,
            "--air-url=none://air",
            "--weather-url=none://weather",
        ]
    )
    assert "environment_alert" in capsys.readouterr().out
    lake = cli.Lake(spark, lake_dir)
    assert sorted_tuples(lake.table(LOCATIONS).read()) == [
        ("North", 'Aster, "Old"', 1.5, 2.0)
    ]
    for spec in QUARANTINE.values():
        assert sorted_tuples(lake.table(spec).read(), "reason") == [("no_body",)]
