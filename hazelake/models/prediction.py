"""Forecasting and imputation models with a time-based train/holdout split.

Forecast features use only days before the target date, and data from ``holdout`` onwards is
excluded from training. A model is fitted whenever a fit is defined, however few the examples.
Otherwise it logs a warning and falls back to a heuristic, so a new data lake gets usable output.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    exp,
    greatest,
    isnotnull,
    lit,
    log1p,
    unix_date,
    when,
)

from hazelake.feeds import LOCATION, POLLUTANTS
from hazelake.functions import clock
from hazelake.functions.health import ALERT_AQI
from hazelake.functions.numeric import sum_columns
from hazelake.operators.series import location_window, daily_means
from hazelake.sources.bronze import read_aqi_readings, read_readings, read_weather
from hazelake.sources.storage import cached, materialize

log = logging.getLogger(__name__)

DEFAULT_HOLDOUT = date(2024, 2, 15)
EVENING_HOUR = 18
WET_DAY_MM = 1

# Minimal regularisation, to keep the system solvable when features are collinear.
_PENALTY = 1e-4


def build_daily_features(aqi_readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Build features from prior days for each location and ``date`` following a day with AQI data.

    ``actual_mean`` and ``actual_peak`` are the labels observed on that date, or null if missing.
    """
    is_evening = clock.hour_of_day("timestamp") >= EVENING_HOUR
    daily_aqi = aqi_readings.groupBy(*LOCATION, "date").agg(
        avg("aqi").alias("mean"),
        F.max("aqi").alias("peak"),
        coalesce(avg(when(is_evening, col("aqi"))), avg("aqi")).alias("evening"),
    )
    daily_weather = daily_means(weather, ["wind_speed_kmph", "precipitation_mm"])
    history_window = location_window("day_number")
    week_window = history_window.rangeBetween(-6, 0)
    next_day_window = history_window.rangeBetween(1, 1)
    wind_anomaly = col("wind_speed_kmph") - avg("wind_speed_kmph").over(history_window)
    return (
        daily_aqi.join(daily_weather, [*LOCATION, "date"], "left")
        .withColumn("day_number", unix_date("date"))
        .select(
            *LOCATION,
            date_add("date", 1).alias("date"),
            "mean",
            "peak",
            "evening",
            avg("mean").over(week_window).alias("week_mean"),
            avg("mean").over(history_window).alias("usual_mean"),
            avg("peak").over(history_window).alias("usual_peak"),
            coalesce(wind_anomaly, lit(0.0)).alias("extra_wind"),
            when(col("precipitation_mm") > WET_DAY_MM, 1.0).otherwise(0.0).alias("wet"),
            F.max("mean").over(next_day_window).alias("actual_mean"),
            F.max("peak").over(next_day_window).alias("actual_peak"),
        )
    )


def _assemble_training_data(
    df: DataFrame, label: Column, features: Sequence[Column]
) -> DataFrame:
    feature_names = [f"feature_{index}" for index in range(len(features))]
    examples = (
        df.select(label.cast("double"), *features)
        .toDF("label", *feature_names)
        .dropna()
    )
    assembler = VectorAssembler(inputCols=feature_names, outputCol="features")
    return assembler.transform(examples).select("label", "features")


def _fit_glm(examples: DataFrame, features: Sequence[Column], family: str) -> Column:
    """Fit a GLM and return its linear predictor as a column, so scoring needs no feature vectors."""
    model = GeneralizedLinearRegression(family=family, regParam=_PENALTY, tol=1e-3).fit(
        examples
    )
    terms = (
        feature * weight
        for feature, weight in zip(features, model.coefficients.tolist())
    )
    return sum_columns(terms) + model.intercept


def _fit_least_squares(
    train_df: DataFrame, label: str, features: Sequence[Column], fallback: Column
) -> Column:
    examples = _assemble_training_data(train_df, col(label), features)
    if examples.isEmpty():
        log.warning("no examples of %s to learn from: a plain rule stands in", label)
        return fallback
    return _fit_glm(examples, features, "gaussian")


def forecast_index(days: DataFrame, holdout: date = DEFAULT_HOLDOUT) -> DataFrame:
    """Predict daily mean AQI from ``holdout`` onwards, given the output of ``build_daily_features``.

    The model is linear in the previous day's mean and evening AQI, the 7-day mean and the
    location's historical mean. Wind and rain enter as interactions with the previous day's mean.
    Falls back to a persistence forecast.
    """
    days = materialize(days)
    previous_mean = col("mean")
    aqi_features = map(col, ("mean", "evening", "week_mean", "usual_mean"))
    features = [
        *aqi_features,
        previous_mean * col("extra_wind"),
        previous_mean * col("wet"),
    ]
    predicted = _fit_least_squares(
        days.filter(col("date") < holdout), "actual_mean", features, previous_mean
    )
    return days.filter(col("date") >= holdout).select(
        *LOCATION,
        "date",
        previous_mean.alias("previous_aqi"),
        col("actual_mean").alias("actual_aqi"),
        predicted.alias("predicted_aqi"),
    )


def forecast_alerts(days: DataFrame, holdout: date = DEFAULT_HOLDOUT) -> DataFrame:
    """Predict the daily probability that AQI exceeds the alert threshold, from ``holdout`` onwards.

    Fits a logistic regression on the log AQI levels and wind anomaly from ``build_daily_features``.
    Falls back to the Laplace-smoothed alert rate until the training data contains both classes.
    """
    days = materialize(days)
    is_alert = col("actual_peak") > ALERT_AQI
    aqi_columns = ("peak", "mean", "week_mean", "usual_peak")
    features = [
        *(log1p(greatest(name, lit(0.0))) for name in aqi_columns),
        col("extra_wind"),
    ]
    with cached(
        _assemble_training_data(days.filter(col("date") < holdout), is_alert, features)
    ) as examples:
        example_count, alert_count = examples.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if 0 < alert_count < example_count:
            probability = 1 / (1 + exp(-_fit_glm(examples, features, "binomial")))
        else:
            log.warning(
                "the examples lack alerts or calm days: their smoothed share stands in"
            )
            probability = lit((alert_count + 1) / (example_count + 2))
    return days.filter(col("date") >= holdout).select(
        *LOCATION,
        "date",
        col("peak").alias("previous_peak"),
        is_alert.alias("alerted"),
        probability.alias("probability"),
    )


def impute_aqi(readings: DataFrame, holdout: date = DEFAULT_HOLDOUT) -> DataFrame:
    """Estimate AQI from the six pollutants where it is missing, and for the whole holdout period.

    Readings missing any pollutant are dropped. The model is linear and falls back to PM2.5, the
    pollutant that AQI tracks most closely.
    """
    complete_readings = readings.dropna(subset=POLLUTANTS)
    is_training_row = isnotnull("aqi") & (col("date") < holdout)
    features = [col(name) for name in POLLUTANTS]
    estimate = _fit_least_squares(
        complete_readings.filter(is_training_row), "aqi", features, col("pm25")
    )
    return complete_readings.filter(~is_training_row).select(
        *LOCATION, "timestamp", "aqi", estimate.alias("estimated_aqi")
    )


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_daily_features(
        read_aqi_readings(spark, data_dir), read_weather(spark, data_dir)
    )


def next_day_aqi_forecast(
    spark: SparkSession, data_dir: str, holdout: date = DEFAULT_HOLDOUT
) -> DataFrame:
    """Forecast each location's next-day mean AQI from past readings and weather."""
    return forecast_index(_days(spark, data_dir), holdout)


def next_day_alert_risk(
    spark: SparkSession, data_dir: str, holdout: date = DEFAULT_HOLDOUT
) -> DataFrame:
    """Predict the probability that each location's next-day AQI exceeds 300, for early warning."""
    return forecast_alerts(_days(spark, data_dir), holdout)


def aqi_imputation(
    spark: SparkSession, data_dir: str, holdout: date = DEFAULT_HOLDOUT
) -> DataFrame:
    """Impute AQI from the pollutants, so that readings without an AQI can be classified."""
    return impute_aqi(read_readings(spark, data_dir), holdout)
