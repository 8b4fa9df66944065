"""Join hourly readings to daily weather."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    date_add,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    rand,
    sequence,
    struct,
    timestamp_seconds,
    transform,
    trunc,
    try_element_at,
    unix_seconds,
)

from hazelake.feeds import (
    AIR_COLUMNS,
    LOCATION,
    COORDINATE_COLUMNS,
    WEATHER,
    WEATHER_COLUMNS,
)
from hazelake.functions import clock
from hazelake.operators.bundles import bundle_by_time, unbundle_with_timestamps
from hazelake.operators.skew import (
    MIN_SKEWED_ROWS,
    group_hash,
    find_skewed_groups,
    salt_join_inputs,
)
from hazelake.operators.versions import (
    LOCATION_MONTH,
    MONTH_START,
    latest_readings,
    latest_versions,
)


def join_with_weather(
    readings: DataFrame,
    weather: DataFrame,
    inclusive_end: bool = True,
    num_salts: int = 1,
    carry: Sequence[str] = (),
    min_heavy_rows: int = MIN_SKEWED_ROWS,
    weather_first: bool = False,
    measures: Sequence[str] = AIR_COLUMNS,
    by_month: bool = False,
) -> DataFrame:
    """Left join each reading to all weather rows for its location starting up to a day earlier.

    With ``inclusive_end``, a reading at midnight also matches the previous day. Duplicates on
    either side fan out. An unmatched reading appears once, with null weather and calendar columns.
    Rows with a null timestamp are dropped. ``measures`` lists the reading's value columns, and
    ``carry`` lists additional reading columns to pass through.

    Both inputs are parsed feeds. A stream-stream join needs a watermark on ``timestamp`` on each
    side. Weather rows are exploded to the days they can match so the day can be part of the join
    key. This limits a reading's candidates to two days instead of its location's full history.

    Spark only handles skewed reading keys automatically in batch mode. For streams, readings are
    salted into ``num_salts`` buckets and weather is replicated to each bucket. Spark never splits
    skewed partitions on the right side of a left join, so static weather is always checked for skew.

    A stream-stream join writes its first input to the state store and rewrites each row once it
    matches. With ``weather_first``, readings match immediately and are written only once.

    With ``by_month``, the day in the join key is truncated to the month, unless weather is skewed.
    Each location-month is then produced by one task and stored together, so downstream monthly
    reports shuffle one partial aggregate instead of one per day.
    """
    skewed_groups = (
        {}
        if weather.isStreaming
        else find_skewed_groups(weather, LOCATION, min_heavy_rows)
    )
    day = clock.to_utc_date("timestamp")
    join_days = array(day, date_add(day, 1)) if inclusive_end else array(day)
    if by_month and not skewed_groups:
        day = trunc(day, "month")
        join_days = array_distinct(transform(join_days, lambda d: trunc(d, "month")))
    has_timestamp = isnotnull("timestamp")
    left = readings.filter(has_timestamp).withColumn("join_day", day)
    right = weather.filter(has_timestamp).withColumn("join_day", explode(join_days))

    join_keys = [*LOCATION, "join_day"]
    post_join_filter = lit(True)
    if skewed_groups:
        left, right, post_join_filter = _salt_skewed_weather(left, right, skewed_groups)
        join_keys.append("weather_lane")
    elif not (readings.isStreaming or weather.isStreaming):
        right = _with_hash_join_hint(right)
    if num_salts > 1:
        # Use a fixed seed so a retried task assigns the same salts.
        left = left.withColumn("reading_lane", (rand(0) * num_salts).cast("int"))
        right = right.withColumn(
            "reading_lane", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        join_keys.append("reading_lane")

    reading_ts, weather_ts = (
        col(f"{side}.timestamp").cast("long") for side in ("reading", "weather")
    )
    conditions = [
        *(col(f"reading.{key}") == col(f"weather.{key}") for key in join_keys),
        # A streaming join uses this time range to determine when to evict state.
        reading_ts.between(weather_ts, weather_ts + clock.SECONDS_PER_DAY),
    ]
    if by_month and not inclusive_end:
        conditions.append(reading_ts < weather_ts + clock.SECONDS_PER_DAY)
    if weather_first:
        joined = right.alias("weather").join(left.alias("reading"), conditions, "right")
    else:
        joined = left.alias("reading").join(right.alias("weather"), conditions, "left")
    return joined.filter(post_join_filter).select(
        "reading.capital",
        "reading.state",
        *(f"weather.{name}" for name in ("date", "year", "month", "day")),
        *(f"reading.{name}" for name in ("timestamp", *COORDINATE_COLUMNS, *measures)),
        *(f"weather.{name}" for name in WEATHER_COLUMNS),
        *(f"reading.{name}" for name in carry),
    )


def join_with_weather_bundled(
    readings: DataFrame,
    weather: DataFrame,
    inclusive_end: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Run ``join_with_weather`` in batch mode, shuffling each location-day's readings as one row.

    Midnight readings are bundled separately because they can also match the previous day. Spark
    cannot push filters on the result down past the shuffle, so filter the input readings instead.
    """
    first_second = unix_seconds(clock.day_start(clock.to_utc_date("timestamp"))) + 1
    bundle_ts = least("timestamp", timestamp_seconds(first_second))
    keys = [*LOCATION, "timestamp", *COORDINATE_COLUMNS, *carry]
    bundles = bundle_by_time(
        readings.select(*keys, *AIR_COLUMNS), bundle_ts, AIR_COLUMNS
    )
    value_columns = [name for name in bundles.columns if name not in keys]
    joined = join_with_weather(
        bundles,
        weather,
        inclusive_end,
        carry=carry,
        measures=value_columns,
        by_month=True,
    )
    return unbundle_with_timestamps(joined, AIR_COLUMNS)


def _with_hash_join_hint(weather: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with weather as the build side to avoid sorting the readings."""
    return weather.hint("shuffle_hash")


def _salt_skewed_weather(
    readings: DataFrame, weather: DataFrame, skewed_groups: Mapping[int, int]
) -> tuple[DataFrame, DataFrame, Column]:
    """Salt the weather of skewed locations and return both join inputs and a post-join filter.

    Readings are replicated to every salt bucket and are unmatched only if no bucket has a match.
    Bucket 0 therefore gets a marker row for each day covered by any bucket, and is the only bucket
    that emits unmatched readings.
    """
    markers = (
        weather.filter(group_hash(LOCATION).isin(*skewed_groups))
        .select(*LOCATION, "timestamp", "join_day", lit(0).alias("weather_lane"))
        .distinct()
    )
    weather, readings = salt_join_inputs(
        weather, readings, LOCATION, skewed_groups, "weather_lane"
    )
    # Force a sort-merge join: duplicates compress so well that Spark would otherwise broadcast them.
    weather = weather.unionByName(markers, allowMissingColumns=True).hint("merge")
    is_unmatched = isnull("weather.timestamp") & (col("reading.weather_lane") == 0)
    return readings, weather, isnotnull("weather.date") | is_unmatched


def with_same_day_weather(
    df: DataFrame, weather: DataFrame, by_month: bool = False
) -> DataFrame:
    """Add the latest weather for each row's location and ``date``, plus a ``has_weather`` flag.

    Duplicate weather and midnight readings cause no fan-out. With ``by_month``, rows already
    partitioned by month are not reshuffled: each looks up its date in a map of at most 31 days
    joined on location and ``MONTH_START``.
    """
    latest = latest_versions(WEATHER, weather, by_month=by_month)
    if by_month:
        day_map = map_from_entries(
            collect_list(struct("date", struct(*WEATHER.measures)))
        )
        monthly = (
            latest.filter(isnotnull("date"))
            .groupBy(*LOCATION_MONTH)
            .agg(day_map.alias("_days"))
        )
        return (
            df.join(_with_hash_join_hint(monthly), list(LOCATION_MONTH), "left")
            .withColumn("_own", try_element_at("_days", col("date")))
            .select(*df.columns, "_own.*", isnotnull("_own").alias("has_weather"))
        )
    daily = latest.select(
        *LOCATION, "date", *WEATHER.measures, lit(True).alias("has_weather")
    )
    return df.join(_with_hash_join_hint(daily), [*LOCATION, "date"], "left").fillna(
        {"has_weather": False}
    )


def hourly_environment(
    readings: DataFrame, weather: DataFrame, by_month: bool = False
) -> DataFrame:
    """Return the latest reading per location and timestamp, with the latest same-day weather.

    The result is partitioned by location and day, or by location and month if ``by_month`` is set.
    """
    latest = latest_readings(readings, by_month=by_month)
    return with_same_day_weather(latest, weather, by_month).drop(MONTH_START)
