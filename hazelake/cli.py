"""The command line: run a job on a lake, or a named query on a folder of tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from typing import get_args

import pandas as pd
from pyspark.sql import DataFrame

from hazelake.plans import (
    bronze,
    compaction,
    landing,
    locations,
    maintenance,
    medallion,
    publishing,
    repair,
    star,
)
from hazelake.quality import content
from hazelake.queries import named_queries
from hazelake.session import build_session
from hazelake.sources.lake import LAYERS, Lake
from hazelake.streaming import alerts, intake, windows

JOBS = (
    landing.add_locations,
    landing.fetch_feeds,
    landing.fetch_missing,
    bronze.ingest,
    medallion.process,
    medallion.carry_forward,
    medallion.update,
    publishing.publish_reports,
    publishing.archive_reports,
    repair.days_to_backfill,
    repair.backfill_environment,
    compaction.compact_gold,
    maintenance.reload_days,
    maintenance.rebuild_history,
    maintenance.upsert_responses,
    maintenance.refresh_location_months,
    maintenance.store_with_weather,
    maintenance.repair_weather,
    locations.merge_location_list,
    locations.build_location_history,
    star.build_star,
    star.compare_weekends,
    content.quarantine_bad_times,
    intake.load_landed_responses,
    intake.deduplicate_readings,
    intake.upsert_weather,
    alerts.raise_alerts,
    alerts.send_notices,
    alerts.track_zones,
    alerts.raise_silence_alarms,
    windows.close_days,
    windows.slide_weeks,
    windows.run_months,
)


def duration(text: str) -> timedelta:
    """Parse a duration with an explicit unit, such as ``10 minutes`` or ``2 days``."""
    if not text.strip()[-1:].isalpha():
        raise ValueError(f"{text} has no unit")
    return pd.Timedelta(text).to_pytimedelta()


# add_argument() kwargs for each parameter type. Parameters of other types keep their default.
_ARGUMENT_KWARGS_BY_TYPE = {
    str: {"type": str},
    int: {"type": int},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    timedelta: {"type": duration, "metavar": "'N UNITS'"},
    bool: {"action": argparse.BooleanOptionalAction},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and query, exposing parameters as options."""
    parser = argparse.ArgumentParser(prog="hazelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="kind", required=True)

    kind_parser = subparsers.add_parser("job", help="build or maintain a lake")
    job_subparsers = kind_parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = _add_subcommand(job_subparsers.add_parser, job, leading=1)
        command.add_argument(
            "--source", help="read the input tables here instead of in the lake"
        )
        command.add_argument(
            "--database", help="the catalog database to show tables in"
        )
        command.add_argument("--format", help="the tables' format, by default parquet")
        for layer in LAYERS:
            command.add_argument(
                f"--{layer}-root", help=f"a folder of its own for {layer} tables"
            )

    kind_parser = subparsers.add_parser(
        "query", help="answer a question without changing the lake"
    )
    query_subparsers = kind_parser.add_subparsers(required=True, metavar="QUERY")
    for query in named_queries().values():
        command = _add_subcommand(query_subparsers.add_parser, query, leading=2)
        command.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )
    return parser


def _add_subcommand(
    add_parser: Callable[..., argparse.ArgumentParser], function: Callable, leading: int
) -> argparse.ArgumentParser:
    """Add a subcommand for a function, with options for parameters after the first ``leading``."""
    doc = inspect.getdoc(function)
    command = add_parser(function.__name__, help=doc.splitlines()[0], description=doc)
    command.add_argument("folder", help="the lake's folder")
    command.add_argument(
        "--master", help="such as local[*]; leave it out under spark-submit"
    )
    command.add_argument("--log-level", default="ERROR", help="how much Spark logs")
    command.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    parameter_names = []
    for parameter in list(inspect.signature(function).parameters.values())[leading:]:
        base_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        if base_type in _ARGUMENT_KWARGS_BY_TYPE:
            parameter_names.append(parameter.name)
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=parameter.default,
                **_ARGUMENT_KWARGS_BY_TYPE[base_type],
            )
    command.set_defaults(function=function, parameters=parameter_names, output=None)
    return command


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job or query."""
    args = build_parser().parse_args(argv)
    options = {name: getattr(args, name) for name in args.parameters}
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("hazelake").setLevel(logging.INFO)
    spark = build_session(args.master)
    spark.sparkContext.setLogLevel(args.log_level)

    if args.kind == "job":
        lake_root = args.folder
        roots = {layer: getattr(args, f"{layer}_root") or lake_root for layer in LAYERS}
        lake = Lake(spark, lake_root, args.source, args.database, roots, args.format)
        result = args.function(lake, **options)
    else:
        result = args.function(spark, args.folder, **options)

    if args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.show, truncate=40)
    elif isinstance(result, landing.Run):
        print(result.run_id)
