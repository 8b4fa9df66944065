"""Per-location time series.

Each series is aggregated from raw rows, with partial aggregation before the shuffle. A location's
row count is then bounded by the time range rather than by its number of readings, so windows
partitioned by location are safe from skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import avg, col, expr, isnotnull, posexplode, unix_date

from hazelake.feeds import LOCATION
from hazelake.functions import clock


def hourly(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate readings by location and ``hour``, as given by ``clock.to_epoch_hour``."""
    hour = clock.to_epoch_hour("timestamp").alias("hour")
    return readings.groupBy(*LOCATION, hour).agg(*aggregates)


def day_vectors(readings: DataFrame, agg_sql: str, *keys: Column | str) -> DataFrame:
    """Build ``hours``, an array of 24 hourly SQL aggregates, per location, ``keys`` and ``date``.

    Readings rarely share an hour, so ``hourly`` shuffles nearly every row along with its location
    columns. This layout shuffles one row per day instead. Hours without a value are null.
    """
    hourly_exprs = (
        f"{agg_sql} FILTER (WHERE _hour = {hour})"
        for hour in range(clock.HOURS_PER_DAY)
    )
    return (
        readings.withColumn("_hour", clock.hour_of_day("timestamp"))
        .groupBy(*LOCATION, *keys, clock.to_utc_date("timestamp").alias("date"))
        .agg(expr(f"array({', '.join(hourly_exprs)})").alias("hours"))
    )


def explode_hours(vectors: DataFrame, value_col: str) -> DataFrame:
    """Explode ``day_vectors`` into one row per non-null value, with ``hour_of_day`` and ``hour``."""
    first_hour = unix_date("date").cast("long") * clock.HOURS_PER_DAY
    return (
        vectors.select("*", posexplode("hours").alias("hour_of_day", value_col))
        .filter(isnotnull(value_col))
        .withColumn("hour", first_hour + col("hour_of_day"))
    )


def hourly_aqi_series(readings: DataFrame, agg_func: str, *keys: Column) -> DataFrame:
    """Aggregate AQI by hour, partitioned so that ``location_window`` needs no further shuffle."""
    vectors = day_vectors(readings, f"{agg_func}(aqi)", *keys)
    return explode_hours(vectors.repartition(*LOCATION), "aqi").drop("hours")


def daily_means(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Average each measure by location and ``date``, keeping the original column names."""
    return df.groupBy(*LOCATION, "date").agg(
        *(avg(name).alias(name) for name in measures)
    )


def location_window(time_col: Column | str) -> WindowSpec:
    """Return a window partitioned by location and ordered by ``time_col``."""
    return Window.partitionBy(*LOCATION).orderBy(time_col)
