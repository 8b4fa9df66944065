"""Reports that compare capitals. One capital may serve many states, which can skew the data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    ceil,
    col,
    count,
    covar_pop,
    floor,
    least,
    percentile_approx,
    row_number,
    stddev_pop,
    struct,
    trunc,
    try_divide,
    when,
)

from hazelake.feeds import AIR, LOCATION, WEATHER
from hazelake.functions import clock
from hazelake.functions.aggregates import alias_columns, sum_where
from hazelake.functions.health import RISK_TERMS
from hazelake.functions.numeric import ScoreTerm, sum_columns
from hazelake.operators.ordered import running_total
from hazelake.operators.series import daily_means
from hazelake.sources.bronze import read_aqi_readings, read_readings, read_weather
from hazelake.sources.storage import materialize

WORST_CAPITALS = 10
AVOID_OUTDOORS_AQI = 100
MONTHLY_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}

# The relative rank error of a percentile sketch is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000

# Minimum number of days and minimum value range (max - min) required to report a correlation.
MIN_CORRELATED_DAYS = 3
MIN_SPREAD = 1e-9


def rank_capitals(aqi_readings: DataFrame, top_n: int = WORST_CAPITALS) -> DataFrame:
    """Return each month's ``top_n`` capitals by mean AQI, with their previous month's rank.

    Avoids fully sorting any month: each task emits only its local top rows, and the previous rank
    is computed by counting the capitals ranked ahead. Each broadcast DataFrame has at most
    ``top_n`` rows per month.
    """
    averages = materialize(
        aqi_readings.groupBy(trunc("date", "month").alias("period"), "capital").agg(
            avg("aqi").alias("average_aqi")
        )
    )
    sort_key = struct((-col("average_aqi")).alias("negated"), "capital")
    rank = row_number().over(Window.partitionBy("period").orderBy(sort_key))
    top_capitals = averages.withColumn("aqi_rank", rank).filter(
        col("aqi_rank") <= top_n
    )

    prev_month = averages.select(
        add_months("period", 1).alias("period"),
        "capital",
        col("average_aqi").alias("previous_average_aqi"),
        sort_key.alias("standing"),
    )
    top_capitals_prev = prev_month.join(
        broadcast(top_capitals), ["period", "capital"], "left_semi"
    )
    prev_ranks = (
        prev_month.select("period", col("standing").alias("rival"))
        .join(broadcast(top_capitals_prev), "period")
        .filter(col("rival") <= col("standing"))
        .groupBy("period", "capital", "previous_average_aqi")
        .agg(count("*").cast("int").alias("previous_rank"))
    )
    return top_capitals.join(
        broadcast(prev_ranks), ["period", "capital"], "left"
    ).select(
        *clock.year_and_month("period"),
        "aqi_rank",
        "capital",
        "average_aqi",
        "previous_rank",
        "previous_average_aqi",
    )


def risk_breakdown(
    readings: DataFrame, terms: Sequence[ScoreTerm] = RISK_TERMS
) -> DataFrame:
    """Compute each term's mean points and share of the risk score per capital and month."""
    points = {term.column: avg(term.share() * 100) for term in terms}
    keys = ["capital", "year", "month"]
    return (
        readings.dropna(subset=list(points))
        .groupBy(*keys)
        .agg(count("*").alias("readings"), *alias_columns(points))
        .withColumn("score", sum_columns(points))
        .unpivot([*keys, "readings", "score"], list(points), "measure", "avg_points")
        .select(
            *keys,
            "measure",
            "readings",
            "avg_points",
            try_divide("avg_points", "score").alias("share"),
        )
    )


def hour_of_day_stats(aqi_readings: DataFrame) -> DataFrame:
    """Compute the mean, exact median and 90th percentile of AQI per capital and hour of day.

    Percentiles are derived from a histogram's cumulative counts, because Spark's exact
    ``percentile`` would hold all distinct values of a group in a single task's memory.
    """
    keys = ["capital", "hour_of_day"]
    with_hour = aqi_readings.withColumn("hour_of_day", clock.hour_of_day("timestamp"))
    histogram = materialize(with_hour.groupBy(*keys, "aqi").count())

    def percentile(fraction: float) -> Column:
        position = (col("total") - 1) * fraction
        lower, upper = (
            F.min(when(col("running") > index, col("aqi")))
            for index in (floor(position), ceil(position))
        )
        return lower + (upper - lower) * F.max(position - floor(position))

    reading_count = F.sum("count")
    high_aqi_count = sum_where(col("aqi") >= AVOID_OUTDOORS_AQI, "count")
    return (
        running_total(histogram, keys, ["aqi"], "count")
        .groupBy(*keys)
        .agg(
            reading_count.alias("readings"),
            (F.sum(col("aqi") * col("count")) / reading_count).alias("avg_aqi"),
            percentile(0.5).alias("median_aqi"),
            percentile(0.9).alias("p90_aqi"),
            (high_aqi_count / reading_count).alias("avoid_outdoors_share"),
        )
    )


def monthly_percentiles(
    readings: DataFrame, quantiles: Mapping[str, float] = MONTHLY_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of each measure per capital and month using mergeable sketches."""
    keys = ["capital", "year", "month"]
    sketches = {
        measure: struct(
            count(measure).alias("value_count"),
            percentile_approx(measure, list(quantiles.values()), SKETCH_ACCURACY).alias(
                "values"
            ),
        )
        for measure in AIR.measures
    }
    estimates = {
        name: col("sketch.values")[index] for index, name in enumerate(quantiles)
    }
    return (
        readings.groupBy(*keys)
        .agg(*alias_columns(sketches))
        .unpivot(keys, list(sketches), "measure", "sketch")
        .filter(col("sketch.value_count") > 0)
        .select(*keys, "measure", "sketch.value_count", *alias_columns(estimates))
    )


def correlate_with_weather(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of daily air and weather measures per capital."""
    daily = daily_means(readings, AIR.measures).join(
        daily_means(weather, WEATHER.measures), [*LOCATION, "date"]
    )
    smallest_spread = least(*(F.max(column) - F.min(column) for column in ("x", "y")))
    is_defined = (count("*") >= MIN_CORRELATED_DAYS) & (smallest_spread >= MIN_SPREAD)
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return (
        daily.unpivot(
            ["capital", *WEATHER.measures], list(AIR.measures), "pollutant", "x"
        )
        .unpivot(
            ["capital", "pollutant", "x"],
            list(WEATHER.measures),
            "weather_measure",
            "y",
        )
        .dropna(subset=["x", "y"])
        .groupBy("capital", "pollutant", "weather_measure")
        .agg(
            count("*").alias("day_count"),
            when(is_defined, pearson).alias("correlation"),
        )
    )


def worst_capitals_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most polluted capitals of each month, with their previous month's rank."""
    return rank_capitals(read_aqi_readings(spark, data_dir))


def risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each capital's monthly risk score into its five weighted terms."""
    return risk_breakdown(read_readings(spark, data_dir))


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each capital's typical AQI by hour of day, to advise on when to go outside."""
    return hour_of_day_stats(read_aqi_readings(spark, data_dir))


def approx_monthly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each capital's monthly median, 90th and 98th percentile of every air measure."""
    return monthly_percentiles(read_readings(spark, data_dir))


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each pollutant with temperature, wind and precipitation per capital."""
    return correlate_with_weather(
        read_readings(spark, data_dir), read_weather(spark, data_dir)
    )
