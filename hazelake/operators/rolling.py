"""Rolling statistics over time-based windows, whose length is unaffected by gaps in the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    date_sub,
    expr,
    lit,
    map_from_entries,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from hazelake.feeds import LOCATION
from hazelake.functions.clock import HOURS_PER_DAY
from hazelake.functions.vectors import array_moments
from hazelake.operators.parsing import with_column_no_pushdown
from hazelake.operators.series import location_window, explode_hours


def daily_partial_aggregates(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute each measure's partial aggregates per key and ``date`` for ``with_rolling_stats``."""
    partials = [
        expr(f"{agg_func}({measure}) AS _{agg_func}_{measure}")
        for measure in measures
        for agg_func in ("sum", "count", "max", "min")
    ]
    return df.groupBy(*keys, "date").agg(*partials)


def with_rolling_stats(
    partials: DataFrame, keys: Sequence[str], measures: Sequence[str], days: int
) -> DataFrame:
    """Add ``count_``, ``avg_``, ``max_`` and ``min_`` of each measure over the last ``days`` days.

    The window runs over ``daily_partial_aggregates``, so it has one row per day even for hot keys.
    Partials from several tables can be unioned: the frame includes all rows with the same date.
    """
    frame = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY date RANGE {days - 1} PRECEDING)"
    statistics = []
    for name in measures:
        statistics += [
            f"sum(_count_{name}) {frame} AS count_{name}",
            f"try_divide(sum(_sum_{name}) {frame}, sum(_count_{name}) {frame}) AS avg_{name}",
            f"max(_max_{name}) {frame} AS max_{name}",
            f"min(_min_{name}) {frame} AS min_{name}",
        ]
    passthrough_cols = [name for name in partials.columns if not name.startswith("_")]
    return partials.selectExpr(*passthrough_cols, *statistics)


def find_high_outliers(vectors: DataFrame, days: int, z_threshold: float) -> DataFrame:
    """Find the hours in ``day_vectors`` output whose z-score exceeds ``z_threshold``.

    The baseline is the location's values over the preceding ``days * 24`` hours; hours with a
    constant baseline are skipped. Returns the ``hour``, its ``value`` and ``z_score``, and the
    baseline's ``count``, ``mean`` and sample ``stddev``.

    A sliding window would aggregate a baseline for every hour. Instead, the overlap of a day's
    baselines is used to prune most hours, and full baselines are computed only for the rest.
    """
    baseline_hours = days * HOURS_PER_DAY
    overlap = F.slice("span", HOURS_PER_DAY, baseline_hours - HOURS_PER_DAY + 1)
    with_bounds = _with_moments(
        _with_lookback_hours(vectors, days), overlap
    ).withColumn("bound", _outlier_lower_bound(baseline_hours, z_threshold))
    candidates = explode_hours(with_bounds, "value").filter(
        col("value") >= col("bound")
    )

    baseline = col("moments")
    stddev = sqrt(try_divide(baseline.squares, baseline["count"] - 1))
    return (
        _with_moments(
            candidates, F.slice("span", col("hour_of_day") + 1, baseline_hours)
        )
        .filter(baseline.varies)
        .select(
            *LOCATION,
            "hour",
            "value",
            "moments.count",
            "moments.mean",
            stddev.alias("stddev"),
        )
        .withColumn("z_score", try_divide(col("value") - col("mean"), "stddev"))
        .filter(col("z_score") > z_threshold)
    )


def _with_lookback_hours(vectors: DataFrame, days: int) -> DataFrame:
    """Add ``span``, an array of hourly values for the previous ``days`` days and the current day."""
    frame = location_window(unix_date("date")).rangeBetween(-days, 0)
    hours_by_date = map_from_entries(collect_list(struct("date", "hours")).over(frame))
    null_hours = array_repeat(lit(None).cast("double"), HOURS_PER_DAY)
    daily_arrays = (
        coalesce(col("span")[date_sub("date", lag)], null_hours)
        for lag in range(days, -1, -1)
    )
    return vectors.withColumn("span", hours_by_date).withColumn(
        "span", concat(*daily_arrays)
    )


def _with_moments(df: DataFrame, values: Column) -> DataFrame:
    compacted = with_column_no_pushdown(df, "moments", array_compact(values))
    return with_column_no_pushdown(compacted, "moments", array_moments("moments"))


def _outlier_lower_bound(baseline_hours: int, z_threshold: float) -> Column:
    """Return a lower bound on outlier values, given the ``moments`` of a subset of the baseline.

    If the remaining values lower the mean by ``d``, the sum of squares grows by at least
    ``count * d**2``. The bound is the minimum of ``mean + z_threshold * stddev`` over all ``d``,
    minus a margin for floating-point error. If the subset is too small, nothing is pruned.
    """
    moments = col("moments")
    coefficient = z_threshold * abs(z_threshold) / (baseline_hours - 1) - try_divide(
        lit(1), moments["count"]
    )
    min_deviation = sqrt(moments.squares * coefficient)
    margin = 1e-9 * (F.abs(moments.mean) + min_deviation)
    return when(coefficient > 0, moments.mean + min_deviation - margin).otherwise(
        float("-inf")
    )
