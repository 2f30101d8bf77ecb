"""Plans that load the registries and maintain the current sensor and container state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborspark.jobs import setup
from harborspark.operators.liveness import deactivate_sensors
from harborspark.operators.registry import (
    SENSOR_REGISTRY,
    VESSEL_REGISTRY,
    RegistrySpec,
)
from harborspark.operators.rules import assess_readings
from harborspark.operators.state import upsert_containers, upsert_sensors
from harborspark.plans.workspace import Period, generate_view_prefix, create_store
from harborspark.settings import Limits
from harborspark.sources.dataset import Dataset
from harborspark.sources.store import Store
from harborspark.tables import CONTAINERS, SENSORS, VESSELS


def init_monitoring_store(
    spark: SparkSession, folder: str, period: Period = Period()
) -> DataFrame:
    """Initialise an empty store, load both registries, and return each input line's outcome."""
    dataset = Dataset(spark, folder)
    store = create_store(spark)
    registration_dfs = dataset.sensor_registrations, dataset.vessel_registrations
    setup.init_store(store, *registration_dfs, period.start, generate_view_prefix())

    def build_report(
        name: str, registry: RegistrySpec, lines_df: DataFrame, kind_col: str
    ) -> DataFrame:
        inserted_df = registry.first_valid_lines(lines_df).select(
            "line_no", registry.key
        )
        stored_df = inserted_df.join(store.read(registry.table), registry.key)
        return (
            registry.outcomes(lines_df)
            .join(
                stored_df.select("line_no", F.col(kind_col).alias("stored_kind")),
                "line_no",
                "left",
            )
            .select(
                F.lit(name).alias("registry"),
                "line_no",
                F.col(registry.key).alias("entity_id"),
                "outcome",
                "stored_kind",
            )
        )

    sensor_report_df = build_report(
        "sensor", SENSOR_REGISTRY, dataset.sensor_registrations, "sensor_type"
    )
    return sensor_report_df.union(
        build_report("vessel", VESSEL_REGISTRY, dataset.vessel_registrations, "status")
    )


def register_sensors(
    spark: SparkSession, folder: str, period: Period = Period()
) -> DataFrame:
    """Insert new sensors from the registry, leaving existing sensors unchanged."""
    dataset = Dataset(spark, folder)
    store = create_store(spark, sensors=dataset.sensors)
    setup.load_registry(
        store, SENSOR_REGISTRY, dataset.sensor_registrations, period.start
    )
    return store.read(SENSORS).drop("metadata")


def register_vessels(
    spark: SparkSession, folder: str, period: Period = Period()
) -> DataFrame:
    """Insert new vessels from the registry, leaving existing vessels unchanged."""
    dataset = Dataset(spark, folder)
    store = create_store(spark, vessels=dataset.vessels)
    setup.load_registry(
        store, VESSEL_REGISTRY, dataset.vessel_registrations, period.start
    )
    return store.read(VESSELS)


def upsert_sensor_state(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the readings into the sensor table, using each sensor's last reading to arrive."""
    dataset = Dataset(spark, folder)
    return _read_sensor_state(
        create_store(spark, sensors=upsert_sensors(dataset.sensors, dataset.readings))
    )


def deactivate_silent_sensors(
    spark: SparkSession,
    folder: str,
    period: Period = Period(),
    limits: Limits = Limits(),
) -> DataFrame:
    """Upsert the readings, deactivate sensors offline at period end, and return the sensor table."""
    dataset = Dataset(spark, folder)
    sensors_df = deactivate_sensors(
        upsert_sensors(dataset.sensors, dataset.readings), period.end, limits
    )
    return _read_sensor_state(create_store(spark, sensors=sensors_df))


def upsert_container_state(
    spark: SparkSession, folder: str, limits: Limits = Limits()
) -> DataFrame:
    """Upsert the readings into the container table: position, vessel, status and sticky flag."""
    dataset = Dataset(spark, folder)
    assessed_df = assess_readings(dataset.readings, dataset.containers, limits)
    merged_df = upsert_containers(dataset.containers, assessed_df)
    return read_container_state(create_store(spark, containers=merged_df))


def read_container_state(store: Store) -> DataFrame:
    """Read the container table from ``store``, dropping static columns that readings never update."""
    return store.read(CONTAINERS).drop("max_weight_kg", "metadata")


def _read_sensor_state(store: Store) -> DataFrame:
    static_columns = (
        "location_name",
        "firmware_version",
        "installation_date",
        "metadata",
    )
    return store.read(SENSORS).drop(*static_columns)
