"""Definitions of the air quality and weather feeds, and the column groups shared by all jobs."""

from collections.abc import Mapping
from dataclasses import dataclass

# Composite location key, since several states may share a capital. Names are matched exactly.
LOCATION = ("state", "capital")
COORDINATE_COLUMNS = ("latitude", "longitude")


@dataclass(frozen=True, eq=False)
class Feed:
    """A remote time series that is fetched per location.

    ``section`` is the response field containing the parallel arrays, ``time_column`` is the
    bronze column for the raw time string, and ``variables`` maps the API's array names to
    the lake's measure names, in column order.
    """

    name: str
    section: str
    time_column: str
    variables: Mapping[str, str]

    @property
    def measures(self) -> tuple[str, ...]:
        return tuple(self.variables.values())


AIR = Feed(
    name="air",
    section="hourly",
    time_column="timestamp",
    variables={
        "european_aqi": "aqi",
        "pm2_5": "pm25",
        "pm10": "pm10",
        "carbon_monoxide": "co",
        "nitrogen_dioxide": "no2",
        "sulphur_dioxide": "so2",
        "ozone": "o3",
    },
)

WEATHER = Feed(
    name="weather",
    section="daily",
    time_column="date",
    variables={
        "temperature_2m_max": "max_temp_c",
        "temperature_2m_min": "min_temp_c",
        "wind_speed_10m_max": "wind_speed_kmph",
        "precipitation_sum": "precipitation_mm",
    },
)

FEEDS = (AIR, WEATHER)

# Pollutant concentration columns. Excludes the AQI, which is derived from them.
POLLUTANTS = tuple(measure for measure in AIR.measures if measure != "aqi")

# Joined tables and reports list the measures of each feed alphabetically.
AIR_COLUMNS = tuple(sorted(AIR.measures))
WEATHER_COLUMNS = tuple(sorted(WEATHER.measures))
ALL_MEASURES = AIR_COLUMNS + WEATHER_COLUMNS

# Typical decimal places per measure. Other values are still stored losslessly but use more space.
# Do not change these: a running streaming join stores its state at these scales.
DEFAULT_DECIMALS = dict.fromkeys(ALL_MEASURES, 1) | {"risk_score": 2}
