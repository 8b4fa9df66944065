"""Events derived from the readings stream: alerts, notices, zone changes and silence alarms.

Notices and zone changes depend on a location's history. That state is kept in a table with one row
per location. Unlike per-key state in a Python function, this lets a batch be reduced to one row per
location and timestamp before any task gets a whole location, and it keeps the work in the JVM.

Timestamps within the allowed lateness of a location's latest one stay open. Their events are
written immediately under ``OPEN_BATCH_ID``, and each later batch rewrites them until finalized.
After any run, the table therefore holds the result for all input so far, regardless of batching.
"""

import logging
from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    equal_null,
    flatten,
    get,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    make_interval,
    posexplode,
    sequence,
    session_window,
    size,
    sort_array,
    struct,
    timestamp_seconds,
    transform,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from hazelake.feeds import LOCATION, COORDINATE_COLUMNS
from hazelake.functions import clock
from hazelake.functions.health import ALERT_AQI, ALERT_RISK_SCORE, GEO_RISK_ZONE
from hazelake.functions.vectors import array_scan
from hazelake.operators.bundles import bundle_rows
from hazelake.operators.enrichment import filter_alerts, with_risk_score
from hazelake.operators.series import location_window, hourly_aqi_series
from hazelake.operators.versions import max_row_per_key
from hazelake.session import run_concurrently
from hazelake.sources.bronze import stream_readings
from hazelake.sources.lake import Lake
from hazelake.sources.schemas import LOCATIONS, LOCATION_KEY_DDL, LOCATION_DDL
from hazelake.sources.storage import materialize
from hazelake.sources.tables import BATCH_ID, TableSpec
from hazelake.streaming.runner import (
    WATERMARK_DELAY,
    append_stream,
    for_each_batch,
    with_watermark,
)

log = logging.getLogger(__name__)

OPEN_BATCH_ID = -2

NOTICE_COOLDOWN = timedelta(hours=6)
SILENCE_TIMEOUT = timedelta(hours=3)

LIVE_ALERTS = TableSpec(
    "live_alerts",
    f"{LOCATION_DDL}, listed boolean, timestamp timestamp, aqi double, risk_score double, cause string",
)
SILENCE_ALARMS = TableSpec(
    "silence_alarms",
    f"{LOCATION_KEY_DDL}, first_seen timestamp, last_seen timestamp, readings bigint",
)
NOTICES = TableSpec.per_batch(
    "alert_notices",
    f"{LOCATION_KEY_DDL}, notice_number int, timestamp timestamp, aqi double",
)
ZONE_CHANGES = TableSpec.per_batch(
    "zone_changes",
    f"{LOCATION_KEY_DDL}, timestamp timestamp, from_zone string, to_zone string, aqi double, "
    "previous_change timestamp",
)


def _state_table_spec(name: str, fields: str) -> TableSpec:
    """Define a two-slot state table. A batch reads one and overwrites the other, for safe replay."""
    return TableSpec(
        name,
        f"{LOCATION_KEY_DDL}, timestamp timestamp, {fields}",
        ("slot",),
        hidden=("slot int",),
    )


NOTICE_STATE = _state_table_spec("last_notices", "notice_number int")
ZONE_STATE = _state_table_spec("last_zones", "to_zone string, zone_since timestamp")


def raise_alerts(lake: Lake) -> StreamingQuery:
    """Append every alerting reading, joined to the location list, without waiting for weather."""
    locations = (
        lake.input(LOCATIONS)
        .read()
        .select(*LOCATION, struct(*COORDINATE_COLUMNS).alias("entry"))
    )
    high_aqi = col("aqi") > ALERT_AQI
    high_risk = col("risk_score") > ALERT_RISK_SCORE
    cause = (
        when(high_aqi & high_risk, "both").when(high_aqi, "aqi").otherwise("risk_score")
    )
    coordinates = {name: coalesce(f"entry.{name}", name) for name in COORDINATE_COLUMNS}
    alerts = (
        filter_alerts(with_risk_score(stream_readings(lake)))
        .join(locations, list(LOCATION), "left")
        .withColumns({**coordinates, "listed": isnotnull("entry"), "cause": cause})
    )
    return append_stream(lake, alerts, LIVE_ALERTS)


def raise_silence_alarms(
    lake: Lake,
    silence: timedelta = SILENCE_TIMEOUT,
    lateness: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Append a location's session of readings once the watermark passes its inactivity gap."""
    gap_duration = make_interval(secs=col("seconds") + silence.total_seconds())
    sessions = (
        with_watermark(_session_boundaries(stream_readings(lake), silence), lateness)
        .groupBy(*LOCATION, session_window("timestamp", gap_duration))
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.sum("readings").alias("readings"),
        )
    )
    return append_stream(lake, sessions, SILENCE_ALARMS)


def _session_boundaries(readings: DataFrame, silence: timedelta) -> DataFrame:
    """Reduce bundled readings to session start and end rows, so no task sorts all readings.

    The start row has the duration in ``seconds`` and the ``readings`` count; the end row has zeros.
    """
    times = col("times")
    splits = col("cuts")
    zero = lit(0).cast("long")

    def is_boundary(index: Column) -> Column:
        gap = get(times, index) - get(times, index - 1)
        return gap.isNull() | (gap > silence.total_seconds())

    def build_boundaries(stop: Column, session_index: Column) -> Column:
        start = splits[session_index]
        first, last = times[start], times[stop - 1]
        return array(
            build_row(first, last - first, (stop - start).cast("long")),
            build_row(last, zero, zero),
        )

    def build_row(time: Column, seconds: Column, count: Column) -> Column:
        timestamp = timestamp_seconds(time).alias("timestamp")
        return struct(timestamp, seconds.alias("seconds"), count.alias("readings"))

    times_df = readings.select(*LOCATION, unix_seconds("timestamp").alias("times"))
    return (
        bundle_rows(times_df, ["times"], lit(True))
        .withColumn("times", sort_array(times))
        .withColumn("cuts", F.filter(sequence(lit(0), size(times)), is_boundary))
        .select(
            *LOCATION,
            inline(
                flatten(transform(F.slice(splits, 2, size(splits)), build_boundaries))
            ),
        )
    )


def _max_aqi_per_timestamp(readings: DataFrame) -> DataFrame:
    """Return the max AQI per location and timestamp, so the time range bounds rows per location."""
    series = hourly_aqi_series(
        readings, "max", clock.minute_of_hour("timestamp").alias("minute")
    )
    seconds = col("hour") * clock.SECONDS_PER_HOUR + col("minute") * 60
    return series.select(
        *LOCATION, timestamp_seconds(seconds).alias("timestamp"), "aqi"
    )


def next_notices(
    peaks: DataFrame, last: DataFrame, pause: timedelta = NOTICE_COOLDOWN
) -> DataFrame:
    """Throttle alerts to sequentially numbered notices at least ``pause`` apart per location.

    ``last`` holds each location's last finalized notice. Suppressed alerts do not extend the
    cooldown.
    """

    def apply_cooldown(notice: Column, alert: Column) -> Column:
        previous = coalesce(notice["timestamp"], "last.timestamp")
        elapsed = unix_seconds(alert["timestamp"]) - unix_seconds(previous)
        return when(elapsed.isNull() | (elapsed >= pause.total_seconds()), alert)

    notices = array_scan(
        "alerts",
        apply_cooldown,
        "struct<timestamp: timestamp, aqi: double, is_open: boolean>",
    )
    return (
        peaks.groupBy(*LOCATION)
        .agg(
            sort_array(collect_list(struct("timestamp", "aqi", "is_open"))).alias(
                "alerts"
            )
        )
        .join(last.alias("last"), list(LOCATION), "left")
        .select(
            *LOCATION,
            coalesce("last.notice_number", lit(0)).alias("sent_before"),
            posexplode(notices).alias("index", "notice"),
        )
        .withColumn("notice_number", col("sent_before") + col("index") + 1)
        .select(*LOCATION, "notice_number", "notice.*")
    )


def next_zones(peaks: DataFrame, last: DataFrame) -> DataFrame:
    """Return each location's zone changes, flagged ``changed``, plus its latest finalized row.

    ``last`` holds each location's latest finalized timestamp so far, its zone at that time, and
    when it entered that zone.
    """
    window = location_window("timestamp")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    change_time = when(col("changed"), col("timestamp"))
    return (
        peaks.join(
            last.drop("timestamp").withColumnRenamed("to_zone", "last_zone"),
            list(LOCATION),
            "left",
        )
        .withColumn("to_zone", GEO_RISK_ZONE.classify("aqi"))
        .withColumns(
            {
                "from_zone": coalesce(lag("to_zone").over(window), "last_zone"),
                "is_newest": ~col("is_open")
                & lead("is_open", default=True).over(window),
            }
        )
        .withColumn("changed", ~equal_null("from_zone", "to_zone"))
        .filter(col("changed") | col("is_newest"))
        .withColumn(
            "previous_change",
            coalesce(F.max(change_time).over(preceding), "zone_since"),
        )
        .withColumn("zone_since", coalesce(change_time, "previous_change"))
        .drop("last_zone", "is_newest")
    )


def _run_stateful_stream(
    lake: Lake,
    readings: DataFrame,
    update_fn: Callable[[DataFrame, DataFrame], DataFrame],
    is_event: Column,
    event_spec: TableSpec,
    state_spec: TableSpec,
    lateness: timedelta,
) -> StreamingQuery:
    """Write events from ``update_fn(peaks, state)`` and save the open and latest finalized rows.

    Finalized events cannot be retracted, so a reading no newer than its location's state is dropped.
    """
    buffer_spec = _state_table_spec(f"{event_spec.name}_open", "aqi double")
    seconds = unix_seconds("timestamp")
    cutoff = (
        F.max(seconds).over(Window.partitionBy(*LOCATION)) - lateness.total_seconds()
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        def load_state(spec: TableSpec) -> DataFrame:
            return (
                lake.table(spec)
                .stored()
                .filter(col("slot") != batch_id % 2)
                .drop("slot")
            )

        def save_state(spec: TableSpec, df: DataFrame) -> None:
            lake.table(spec).replace_partitions(
                df.withColumn("slot", lit(batch_id % 2))
            )

        state = load_state(state_spec)
        is_late = [
            *(batch[name] == state[name] for name in LOCATION),
            batch.timestamp <= state.timestamp,
        ]
        if late_count := batch.join(state, is_late, "left_semi").count():
            log.warning(
                "%s: dropped %d rows that arrived too late", event_spec.name, late_count
            )
        on_time = batch.join(state, is_late, "left_anti").unionByName(
            load_state(buffer_spec)
        )
        peaks = materialize(
            _max_aqi_per_timestamp(on_time).withColumn("is_open", seconds >= cutoff)
        )
        updates = materialize(update_fn(peaks, state))

        finalized = state.unionByName(
            updates.filter(~col("is_open")).select(state_spec.columns)
        )
        new_state = max_row_per_key(
            finalized, LOCATION, state_spec.columns[len(LOCATION) :]
        )
        output_batch_id = (
            when(col("is_open"), OPEN_BATCH_ID).otherwise(batch_id).cast("long")
        )
        events = updates.filter(is_event).withColumn(BATCH_ID, output_batch_id)
        writes = [
            partial(
                lake.table(event_spec).replace_partitions, events, [[OPEN_BATCH_ID]]
            ),
            partial(save_state, state_spec, new_state),
            partial(save_state, buffer_spec, peaks.filter("is_open")),
        ]
        run_concurrently(lake.spark, writes)

    aqi_readings = readings.filter(isnotnull("aqi")).select(buffer_spec.columns)
    return for_each_batch(lake, aqi_readings, event_spec, process_batch)


def send_notices(
    lake: Lake,
    pause: timedelta = NOTICE_COOLDOWN,
    lateness: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Append notices for each alerting location, at most one per ``pause`` interval."""
    alerts = filter_alerts(with_risk_score(stream_readings(lake)))
    update_fn = partial(next_notices, pause=pause)
    return _run_stateful_stream(
        lake, alerts, update_fn, lit(True), NOTICES, NOTICE_STATE, lateness
    )


def track_zones(lake: Lake, lateness: timedelta = WATERMARK_DELAY) -> StreamingQuery:
    """Append an event for a location's initial zone and for each zone change."""
    readings = stream_readings(lake)
    changed = col("changed")
    return _run_stateful_stream(
        lake, readings, next_zones, changed, ZONE_CHANGES, ZONE_STATE, lateness
    )


def stream_live_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every alerting reading, with its cause and current location list coordinates."""
    lake = Lake.trial(spark, data_dir)
    raise_alerts(lake)
    return lake.table(LIVE_ALERTS).read()


def stream_silence_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions after which a location sent no readings for more than three hours."""
    lake = Lake.trial(spark, data_dir)
    raise_silence_alarms(lake)
    return lake.table(SILENCE_ALARMS).read()


def stream_alert_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert notices, throttled to at most one per location in any six hours."""
    lake = Lake.trial(spark, data_dir)
    send_notices(lake)
    return lake.table(NOTICES).read().drop(BATCH_ID)


def stream_zone_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's risk zone changes, for updating the map."""
    lake = Lake.trial(spark, data_dir)
    track_zones(lake)
    return lake.table(ZONE_CHANGES).read().drop(BATCH_ID)
