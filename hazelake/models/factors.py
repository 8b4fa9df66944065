"""Regression of AQI on weather, and principal component analysis (PCA) of the pollutants."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    sqrt,
    var_pop,
)

from hazelake.feeds import AIR, LOCATION, POLLUTANTS
from hazelake.functions.aggregates import alias_columns
from hazelake.functions.numeric import sum_columns
from hazelake.operators.series import daily_means
from hazelake.sources.bronze import read_bronze, read_aqi_readings, read_weather

WEATHER_COEFFICIENTS = {
    "wind_coef": "wind_speed_kmph",
    "rain_coef": "precipitation_mm",
    "temp_coef": "max_temp_c",
}
MIN_EXAMPLES = 10
RIDGE_PENALTY = 1.0
NUM_COMPONENTS = 3


def _pair_name(left: str, right: str) -> str:
    return "_with_".join(sorted((left, right)))


def _covariances(columns: Sequence[str]) -> dict[str, Column]:
    """Build population variance and pairwise covariance aggregates, keyed by ``_pair_name``."""
    return {
        _pair_name(left, right): (
            var_pop(left) if left == right else covar_pop(left, right)
        )
        for left, right in combinations_with_replacement(columns, 2)
    }


def _determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def regress_on_weather(
    aqi_readings: DataFrame,
    weather: DataFrame,
    penalty: float = RIDGE_PENALTY,
    min_examples: int = MIN_EXAMPLES,
) -> DataFrame:
    """Fit a ridge regression of daily AQI on wind, rain and temperature for each capital.

    A single aggregation computes the means and covariances, then Cramer's rule solves each
    capital's three normal equations as column expressions. The intercept is not penalised.
    """
    features = list(WEATHER_COEFFICIENTS.values())
    columns = ["aqi", *features]
    moments = (
        daily_means(aqi_readings, ["aqi"])
        .join(
            daily_means(weather, features).dropna(subset=features), [*LOCATION, "date"]
        )
        .groupBy("capital")
        .agg(
            count("*").alias("examples"),
            *(avg(name).alias(name) for name in columns),
            *alias_columns(_covariances(columns)),
        )
        .filter(col("examples") >= min_examples)
    )

    ridge = penalty / col("examples")
    matrix = [
        [
            col(_pair_name(left, right)) + (ridge if left == right else 0)
            for right in features
        ]
        for left in features
    ]
    target_covs = [col(_pair_name(feature, "aqi")) for feature in features]
    coefficients = {
        name: _determinant([*matrix[:row], target_covs, *matrix[row + 1 :]])
        / _determinant(matrix)
        for row, name in enumerate(WEATHER_COEFFICIENTS)
    }

    slopes = [col(name) for name in coefficients]
    intercept = col("aqi") - sum_columns(
        slope * col(mean_col) for slope, mean_col in zip(slopes, features)
    )
    explained_variance = sum_columns(
        slope * (cov + ridge * slope) for slope, cov in zip(slopes, target_covs)
    )
    rmse = sqrt(greatest(col(_pair_name("aqi", "aqi")) - explained_variance, lit(0.0)))
    return moments.withColumns(coefficients).select(
        "capital",
        "examples",
        intercept.alias("intercept"),
        *coefficients,
        rmse.alias("rmse"),
    )


def principal_components(
    df: DataFrame, measures: Sequence[str], num_components: int = NUM_COMPONENTS
) -> DataFrame:
    """Return the leading eigenvectors of the correlation matrix, ignoring rows missing a measure.

    Each vector's largest-magnitude loading is made positive. The result is empty if any measure
    is constant. The matrix is computed in one pass, and its size depends only on the measures.
    """
    min_range = least(*(F.max(name) - F.min(name) for name in measures)).alias(
        "narrowest"
    )
    moments = (
        df.dropna(subset=measures)
        .agg(min_range, *alias_columns(_covariances(measures)))
        .first()
    )

    loadings = []
    if moments.narrowest:
        covariance = np.array(
            [[moments[_pair_name(a, b)] for b in measures] for a in measures]
        )
        stddev = np.sqrt(np.diag(covariance))
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance / np.outer(stddev, stddev)
        )
        for component in range(1, num_components + 1):
            vector, variance_ratio = eigenvectors[:, -component], float(
                eigenvalues[-component]
            ) / len(measures)
            vector = vector * np.sign(vector[np.abs(vector).argmax()])
            loadings += [
                (component, *entry, variance_ratio)
                for entry in zip(measures, vector.tolist())
            ]
    return df.sparkSession.createDataFrame(
        loadings,
        "component int, measure string, loading double, explained_share double",
    )


def weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of wind, rain and temperature on each capital's daily AQI."""
    return regress_on_weather(
        read_aqi_readings(spark, data_dir), read_weather(spark, data_dir)
    )


def pollutant_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the six pollutants, as a check on the risk weights."""
    return principal_components(read_bronze(spark, data_dir, AIR), POLLUTANTS)
