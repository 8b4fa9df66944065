"""Pollution event detection: alert episodes, AQI spikes and spatiotemporal smog clusters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_from_unix_date,
    row_number,
    shiftright,
    unix_date,
)

from hazelake.feeds import LOCATION
from hazelake.functions import clock
from hazelake.functions.geo import grid_cell
from hazelake.operators.components import lattice_components
from hazelake.operators.enrichment import filter_alerts, with_risk_score
from hazelake.operators.rolling import find_high_outliers
from hazelake.operators.series import location_window, day_vectors, hourly
from hazelake.sources.bronze import read_aqi_readings, read_readings

BASELINE_DAYS = 7
MIN_BASELINE_HOURS = 24
SPIKE_Z_SCORE = 4
POLLUTED_AQI = 100

# Each cell-day is bit-packed into one integer that sorts by day, row and column. Rows and columns
# are offset by half their bit field's range, which keeps them positive and well within bounds.
_FIELD_BITS = 12
_FIELD = 1 << _FIELD_BITS
_FIELD_OFFSET = _FIELD // 2


def sessionize_alerts(readings: DataFrame) -> DataFrame:
    """Group each location's consecutive alert hours into episodes with peak AQI and risk score."""
    alert_hours = hourly(
        filter_alerts(with_risk_score(readings)),
        F.max("aqi").alias("aqi"),
        F.max("risk_score").alias("score"),
    )
    return (
        alert_hours.withColumn(
            "episode", col("hour") - row_number().over(location_window("hour"))
        )
        .groupBy(*LOCATION, "episode")
        .agg(
            clock.from_epoch_hour(F.min("hour")).alias("first_hour"),
            clock.from_epoch_hour(F.max("hour")).alias("last_hour"),
            count("*").cast("int").alias("hour_count"),
            F.max("aqi").alias("peak_aqi"),
            F.max("score").alias("peak_risk_score"),
        )
        .drop("episode")
    )


def find_spikes(
    aqi_readings: DataFrame,
    baseline_days: int = BASELINE_DAYS,
    min_hours: int = MIN_BASELINE_HOURS,
    z_threshold: float = SPIKE_Z_SCORE,
) -> DataFrame:
    """Find hours whose max AQI has a z-score above ``z_threshold`` against the location's baseline."""
    spikes = find_high_outliers(
        day_vectors(aqi_readings, "max(aqi)"), baseline_days, z_threshold
    )
    return spikes.filter(col("count") >= min_hours).select(
        *LOCATION,
        clock.from_epoch_hour("hour").alias("timestamp"),
        col("value").alias("aqi"),
        col("count").alias("baseline_hours"),
        col("mean").alias("baseline_mean"),
        col("stddev").alias("baseline_stddev"),
        "z_score",
    )


def label_smog_events(
    aqi_readings: DataFrame, aqi_threshold: float = POLLUTED_AQI
) -> DataFrame:
    """Label each polluted cell-day with its smog event using connected components.

    Cell-days are connected if they share a side on the same day, or are the same cell on
    consecutive days. An event is identified by its first member, ordered by day, row and column.
    """
    epoch_day = unix_date("date").cast("long")
    packed = (
        (epoch_day * _FIELD + col("cell_row") + _FIELD_OFFSET) * _FIELD
        + col("cell_col")
        + _FIELD_OFFSET
    )
    polluted = (
        aqi_readings.groupBy("date", *grid_cell())
        .agg(avg("aqi").alias("aqi"))
        .filter(col("aqi") >= aqi_threshold)
        .select(packed.alias("cell"))
    )
    members = lattice_components(polluted, shifts=(0, _FIELD_BITS, 2 * _FIELD_BITS))
    events = members.groupBy("component").agg(
        count("*").alias("event_size"),
        _unpack_cell_date(F.max("cell")).alias("event_last_date"),
    )
    return members.join(events, "component").select(
        *_unpack_cell(col("cell"), "date", "cell_row", "cell_col"),
        *_unpack_cell(col("component"), "event_date", "event_row", "event_col"),
        "event_size",
        "event_last_date",
    )


def _unpack_cell_date(cell: Column) -> Column:
    return date_from_unix_date(shiftright(cell, 2 * _FIELD_BITS).cast("int"))


def _unpack_cell(
    cell: Column, date_alias: str, row_alias: str, col_alias: str
) -> list[Column]:
    def extract_field(shift: int) -> Column:
        return (shiftright(cell, shift).bitwiseAND(_FIELD - 1) - _FIELD_OFFSET).cast(
            "int"
        )

    return [
        _unpack_cell_date(cell).alias(date_alias),
        extract_field(_FIELD_BITS).alias(row_alias),
        extract_field(0).alias(col_alias),
    ]


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize alert readings into episodes with a start, an end and a peak."""
    return sessionize_alerts(read_readings(spark, data_dir))


def aqi_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes against a location's prior week, which fixed thresholds miss in clean areas."""
    return find_spikes(read_aqi_readings(spark, data_dir))


def smog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect smog events as regions of polluted grid cells connected in space and time."""
    return label_smog_events(read_aqi_readings(spark, data_dir))
