"""The five views used by dashboards and BI tools.

Each is defined once in SQL and exposed both as a DataFrame function and as a named view over the
published tables. Lookback windows have no upper bound, so events with future timestamps from clock
skew are included. Facts are aggregated before joining to dimensions, keeping every join one-to-one.
"""

from datetime import datetime, timedelta
from string import Template

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborspark.functions import bands
from harborspark.functions.time import to_micros
from harborspark.settings import Limits, LookbackWindows

ZONE_STATS_SQL = """
WITH recent AS (
    SELECT sensor_id,
           count(*) AS events,
           count_if(is_anomaly) AS anomalous,
           sum(temperature_celsius) AS temperature_sum,
           count(temperature_celsius) AS temperatures,
           max(temperature_celsius) AS hottest,
           sum(battery_level) AS battery_sum,
           count(battery_level) AS batteries
    FROM {sensor_events}
    WHERE event_timestamp >= $zone_stats_from AND event_month >= $zone_stats_month
    GROUP BY sensor_id
)
SELECT zone,
       count(events) AS active_sensors,
       coalesce(sum(events), 0) AS total_events_1h,
       try_divide(double(sum(temperature_sum)), sum(temperatures)) AS avg_temperature,
       double(max(hottest)) AS max_temperature,
       try_divide(double(sum(battery_sum)), sum(batteries)) AS avg_battery_level,
       coalesce(sum(anomalous), 0) AS anomaly_count,
       $zone_health AS health
FROM {sensors} LEFT JOIN recent USING (sensor_id)
GROUP BY zone
"""

SENSOR_HEALTH_SQL = """
WITH recent AS (
    SELECT sensor_id,
           try_divide(double(sum(battery_level)), count(battery_level)) AS avg_battery,
           double(min(battery_level)) AS min_battery,
           try_divide(double(sum(signal_strength)), count(signal_strength)) AS avg_signal,
           max(event_timestamp) AS last_heartbeat,
           count(*) AS events
    FROM {sensor_events}
    WHERE event_timestamp > $sensor_health_from AND event_month >= $sensor_health_month
    GROUP BY sensor_id
)
SELECT sensor_id, sensor_type, zone, manufacturer, model,
       avg_battery, min_battery, avg_signal, last_heartbeat,
       (unix_micros($as_of) - unix_micros(last_heartbeat)) / 6e7 AS minutes_since_last,
       coalesce(events, 0) AS events_last_hour,
       is_active
FROM {sensors} LEFT JOIN recent USING (sensor_id)
"""

CONTAINER_POSITIONS_SQL = """
SELECT container_id, vessel_id, current_zone AS zone, current_lat AS latitude,
       current_lon AS longitude, equipment_status, temperature_celsius, is_flagged, last_seen
FROM {containers}
WHERE last_seen >= $positions_from
"""

ANOMALY_SUMMARY_SQL = """
SELECT anomaly_type, severity, zone,
       count(*) AS total_count,
       count_if(NOT is_resolved) AS open_count,
       max(detected_at) AS latest_occurrence
FROM {anomalies}
WHERE detected_at >= $anomalies_from AND detected_month >= $anomalies_month
GROUP BY ALL
ORDER BY total_count DESC
"""

VESSEL_STATUS_SQL = """
WITH cargo AS (
    SELECT vessel_id, count(*) AS aboard, count_if(is_flagged) AS flagged
    FROM {containers}
    GROUP BY vessel_id
)
SELECT vessel_id, vessel_name, flag_country, vessel_type, berth_location, status,
       arrival_time, departure_time, captain_name, gross_tonnage,
       coalesce(aboard, 0) AS container_count,
       coalesce(flagged, 0) AS flagged_containers
FROM {vessels} LEFT JOIN cargo USING (vessel_id)
"""

VIEWS = {
    "v_live_sensor_stats": ZONE_STATS_SQL,
    "v_sensor_health": SENSOR_HEALTH_SQL,
    "v_container_positions": CONTAINER_POSITIONS_SQL,
    "v_anomaly_summary": ANOMALY_SUMMARY_SQL,
    "v_vessel_status": VESSEL_STATUS_SQL,
}


def render_view_sql(view_sql: str, as_of: str, lookbacks: LookbackWindows) -> str:
    """Render a view's SQL relative to the SQL expression ``as_of``, keeping table placeholders.

    Each lookback window also supplies its start month, which enables partition pruning.
    """
    time_exprs = {"as_of": as_of}
    for name, duration in vars(lookbacks).items():
        start_micros = f"(unix_micros({as_of}) - {to_micros(duration)})"
        start_date = f"date_from_unix_date(int({start_micros} DIV {to_micros(timedelta(days=1))}))"
        time_exprs[f"{name}_from"] = f"timestamp_micros({start_micros})"
        time_exprs[f"{name}_month"] = f"left(string({start_date}), 7)"
    return Template(view_sql).substitute(time_exprs, zone_health=bands.ZONE_HEALTH_SQL)


def zone_live_stats(
    sensors: DataFrame,
    events: DataFrame,
    as_of: datetime,
    lookbacks: LookbackWindows = LookbackWindows(),
) -> DataFrame:
    """Return statistics and ``health`` per zone for the last hour.

    Events are attributed to their sensor's current zone, not the zone where they occurred.
    """
    return _query_view(
        ZONE_STATS_SQL, as_of, lookbacks, sensors=sensors, sensor_events=events
    )


def sensor_health(
    sensors: DataFrame,
    events: DataFrame,
    as_of: datetime,
    lookbacks: LookbackWindows = LookbackWindows(),
) -> DataFrame:
    """Return each sensor's battery level, signal strength and heartbeat age for the last hour."""
    return _query_view(
        SENSOR_HEALTH_SQL, as_of, lookbacks, sensors=sensors, sensor_events=events
    )


def sort_by_staleness(health: DataFrame) -> DataFrame:
    """Sort :func:`sensor_health` output for triage: oldest heartbeat first, nulls last."""
    return health.orderBy(F.desc_nulls_last("minutes_since_last"), "sensor_id")


def with_health_bands(health: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Add ``battery_band``, ``signal_band`` and ``status`` to :func:`sensor_health` output."""
    return health.withColumns(
        {
            "battery_band": bands.battery_band(F.col("avg_battery")),
            "signal_band": bands.signal_band(F.col("avg_signal")),
            "status": bands.online_status(
                F.col("is_active"), F.col("minutes_since_last"), limits
            ),
        }
    )


def container_positions(
    containers: DataFrame,
    as_of: datetime,
    lookbacks: LookbackWindows = LookbackWindows(),
) -> DataFrame:
    """Return the position and condition of containers seen in the last 15 minutes."""
    return _query_view(CONTAINER_POSITIONS_SQL, as_of, lookbacks, containers=containers)


def anomaly_summary(
    anomalies: DataFrame,
    as_of: datetime,
    lookbacks: LookbackWindows = LookbackWindows(),
) -> DataFrame:
    """Count the last 24 hours of anomalies by type, severity and zone, most frequent first."""
    return _query_view(ANOMALY_SUMMARY_SQL, as_of, lookbacks, anomalies=anomalies)


def vessel_status(vessels: DataFrame, containers: DataFrame) -> DataFrame:
    """Return each vessel with its total and flagged container counts."""
    return vessels.sparkSession.sql(
        VESSEL_STATUS_SQL, vessels=vessels, containers=containers
    )


def _query_view(
    view_sql: str, as_of: datetime, lookbacks: LookbackWindows, **tables: DataFrame
) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    return spark.sql(
        render_view_sql(view_sql, f"timestamp_micros({to_micros(as_of)})", lookbacks),
        **tables,
    )
