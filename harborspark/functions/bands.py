"""Column expressions for the dashboard's fleet-wide status classifications."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from harborspark.functions.logic import first_matching_label
from harborspark.settings import Limits

# Thresholds between adjacent bands.
DANGER_ANOMALY_THRESHOLD = 5
CRITICAL_BATTERY, LOW_BATTERY = 15, 35
GOOD_SIGNAL_DBM, POOR_SIGNAL_DBM = -65, -80

# Zone health by anomalous event count. Written in SQL because a published view uses it.
ZONE_HEALTH_SQL = f"""CASE WHEN anomaly_count > {DANGER_ANOMALY_THRESHOLD} THEN 'danger'
                       WHEN anomaly_count > 0 THEN 'warn' ELSE 'ok' END"""


def battery_band(level: Column) -> Column:
    """Classify a battery level as ``unknown``, ``critical``, ``low`` or ``ok``. Zero is critical."""
    bands = {
        "unknown": level.isNull(),
        "critical": level < CRITICAL_BATTERY,
        "low": level < LOW_BATTERY,
    }
    return first_matching_label(bands, otherwise="ok")


def signal_band(dbm: Column) -> Column:
    """Classify signal strength as ``unknown``, ``good``, ``fair`` or ``poor``."""
    bands = {
        "unknown": dbm.isNull(),
        "good": dbm > GOOD_SIGNAL_DBM,
        "fair": dbm > POOR_SIGNAL_DBM,
    }
    return first_matching_label(bands, otherwise="poor")


def online_status(
    is_active: Column, minutes_silent: Column, limits: Limits = Limits()
) -> Column:
    """Return ``OFFLINE`` if deactivated or silent too long. A null duration counts as online."""
    is_offline = ~is_active | (minutes_silent > limits.offline_minutes)
    return first_matching_label({"OFFLINE": is_offline}, otherwise="ONLINE")


def format_age(age_micros: Column) -> Column:
    """Format an age as ``42s ago``, ``7m ago`` or ``3h ago``, rounding half up."""

    def format_in_unit(unit_seconds: int, suffix: str) -> Column:
        rounded = F.floor(
            (age_micros + unit_seconds * 500_000) / (unit_seconds * 1_000_000)
        )
        return F.concat(rounded.cast("string"), F.lit(f"{suffix} ago"))

    return (
        F.when(age_micros < 60_000_000, format_in_unit(1, "s"))
        .when(age_micros < 3_600_000_000, format_in_unit(60, "m"))
        .otherwise(format_in_unit(3600, "h"))
    )
