"""Risk scoring, classification and alerting for batch and streaming readings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazelake.functions import health
from hazelake.functions.bands import Bands
from hazelake.functions.numeric import ScoreTerm

# Maps each classification column to its source column and bands.
CLASSES = {
    "diseases": ("aqi", health.DISEASES),
    "danger_level": ("aqi", health.DANGER_LEVEL),
    "risk_level": ("risk_score", health.RISK_LEVEL),
    "recommendation": ("aqi", health.RECOMMENDATION),
    "geo_risk_zone": ("aqi", health.GEO_RISK_ZONE),
}


def with_risk_score(
    readings: DataFrame, terms: Iterable[ScoreTerm] = health.RISK_TERMS
) -> DataFrame:
    """Add the ``risk_score`` column."""
    return readings.withColumn("risk_score", health.risk_score(terms))


def enrich(
    readings: DataFrame,
    terms: Iterable[ScoreTerm] = health.RISK_TERMS,
    classes: Mapping[str, tuple[str, Bands]] = CLASSES,
    missing: str | None = None,
) -> DataFrame:
    """Add ``risk_score`` and the classification columns.

    The published classifications handle nulls inconsistently: a reading with no values is labelled
    safe, critical and red. Pass ``missing`` to use the same label in all of them instead.
    """
    labels = {
        name: bands.with_missing(missing or bands.missing).classify(source_col)
        for name, (source_col, bands) in classes.items()
    }
    return with_risk_score(readings, terms).withColumns(labels)


def filter_alerts(
    readings: DataFrame,
    aqi_threshold: float = health.ALERT_AQI,
    risk_threshold: float = health.ALERT_RISK_SCORE,
) -> DataFrame:
    """Return scored readings that exceed either threshold, even if the other value is null."""
    return readings.filter(
        (col("aqi") > aqi_threshold) | (col("risk_score") > risk_threshold)
    )
