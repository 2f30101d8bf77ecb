"""Analytics for feed data quality and operator workload."""

from pyspark.sql import DataFrame, SparkSession

from harborspark.analytics import feed_quality, incidents, rollups, sketches
from harborspark.operators.movement import with_displacement
from harborspark.operators.rules import assess_readings, detect_rule_anomalies
from harborspark.operators.validation import validate_messages
from harborspark.plans.workspace import Period, create_store
from harborspark.settings import Limits
from harborspark.sources.dataset import Dataset
from harborspark.sources.scratch import materialize


def ingest_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected and duplicate messages per sender and day to find faulty devices."""
    dataset = Dataset(spark, folder)
    return feed_quality.ingest_quality(
        validate_messages(dataset.messages_to_parse, dataset.vessels)
    )


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile payload keys and value types to detect schema drift from firmware changes."""
    return feed_quality.schema_drift(Dataset(spark, folder).messages_to_parse)


def arrival_lateness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report late, out-of-order and duplicate events per sensor to find faulty clocks and links."""
    return feed_quality.arrival_lateness(Dataset(spark, folder).readings)


def stale_state_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find sensors and containers whose state was overwritten by an older, late-arriving event."""
    return feed_quality.stale_state(Dataset(spark, folder).readings)


def anomaly_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Group bursts of repeated anomalies into incidents for operator triage."""
    return incidents.group_incidents(Dataset(spark, folder).anomalies)


def resolution_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute anomaly time to resolution by severity and zone."""
    return incidents.resolution_times(Dataset(spark, folder).anomalies)


def open_backlog_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily backlog of open anomalies by severity."""
    return incidents.backlog_by_day(Dataset(spark, folder).anomalies)


def threshold_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest candidate thresholds by counting the anomalies each would have raised."""
    dataset = Dataset(spark, folder)
    return incidents.backtest_limits(
        with_displacement(dataset.readings, dataset.containers)
    )


def zone_hourly_rollup(
    spark: SparkSession, folder: str, limits: Limits = Limits()
) -> DataFrame:
    """Compute hourly zone statistics, with subtotals per hour and per zone."""
    dataset = Dataset(spark, folder)
    return rollups.zone_hours(
        assess_readings(dataset.readings, dataset.containers, limits)
    )


def vessel_call_report(
    spark: SparkSession, folder: str, limits: Limits = Limits()
) -> DataFrame:
    """Summarize the readings and anomalies of each vessel's cargo during its port call."""
    dataset = Dataset(spark, folder)
    assessed_readings = assess_readings(dataset.readings, dataset.containers, limits)
    return rollups.vessel_calls(dataset.vessels, assessed_readings)


def gold_history_backfill(
    spark: SparkSession,
    folder: str,
    period: Period = Period(),
    limits: Limits = Limits(),
) -> DataFrame:
    """Backfill point-in-time gold totals for every ten-second refresh in the period."""
    dataset = Dataset(spark, folder)
    new_anomalies = detect_rule_anomalies(
        with_displacement(dataset.readings, dataset.containers), limits
    )
    return rollups.gold_history(
        dataset.readings,
        materialize(new_anomalies.select("container_id", "severity", "created_at")),
        dataset.containers,
        dataset.anomalies,
        dataset.resolution_requests,
        period.start,
        period.end,
    )


def approx_distinct_reporters(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch per zone and hour, and estimate distinct reporters over longer periods."""
    store = create_store(spark)
    with store.transaction("sketch") as txn:
        hourly_sketches = sketches.reporter_sketches(Dataset(spark, folder).readings)
        txn.append(sketches.REPORTER_SKETCHES, hourly_sketches)
    return sketches.distinct_reporters(store.read(sketches.REPORTER_SKETCHES))


def approx_measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of the main measures per zone, for tuning thresholds."""
    return sketches.measure_quantiles(Dataset(spark, folder).readings)


def approx_heavy_reporters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the sensors, containers and vessels that are heavy hitters by hourly message volume."""
    return sketches.heavy_reporters(Dataset(spark, folder).readings)
