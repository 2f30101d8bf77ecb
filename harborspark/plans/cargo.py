"""Container analytics: movement, temperature and proximity."""

from pyspark.sql import DataFrame, SparkSession

from harborspark.analytics import cargo_flow, contacts, groups, temperatures, tracks
from harborspark.plans.workspace import Period
from harborspark.sources.dataset import Dataset


def container_zone_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each container's readings into zone visits with entry, exit and dwell time."""
    return cargo_flow.zone_visits(Dataset(spark, folder).readings)


def zone_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count container transitions between each pair of zones to show cargo flow."""
    return cargo_flow.zone_flows(Dataset(spark, folder).readings)


def zone_occupancy_timeline(
    spark: SparkSession, folder: str, period: Period = Period()
) -> DataFrame:
    """Count the containers and reefers in each zone at 15-minute intervals."""
    dataset = Dataset(spark, folder)
    return cargo_flow.zone_occupancy(
        dataset.readings, dataset.containers, period.start, period.end
    )


def inactive_containers(
    spark: SparkSession, folder: str, period: Period = Period()
) -> DataFrame:
    """Find containers that have been stationary for at least four hours."""
    return tracks.inactive_containers(Dataset(spark, folder).readings, period.end)


def thin_container_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Simplify each container's track to remove GPS jitter, and compute the distance along it."""
    return tracks.thin_tracks(Dataset(spark, folder).readings)


def locate_overheating(spark: SparkSession, folder: str) -> DataFrame:
    """Add the container's last known position to overheating readings, as probes report none."""
    return tracks.locate_overheating(Dataset(spark, folder).readings)


def containers_near_overheating(spark: SparkSession, folder: str) -> DataFrame:
    """Find containers that were near an overheating container, for fire inspection."""
    return contacts.containers_near_overheating(Dataset(spark, folder).readings)


def container_stack_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster adjacent containers into stacks to show where a fire could spread."""
    return groups.container_stacks(Dataset(spark, folder).readings)


def sensor_container_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of sensors and containers, which must be replayed together."""
    return groups.sensor_container_groups(Dataset(spark, folder).readings)


def cold_chain_excursions(spark: SparkSession, folder: str) -> DataFrame:
    """Find intervals in which a refrigerated container was outside 0 to 8 degrees Celsius."""
    dataset = Dataset(spark, folder)
    return temperatures.cold_chain_excursions(dataset.readings, dataset.containers)


def temperature_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes against each container's trailing 30 minutes, even below the threshold."""
    return temperatures.temperature_spikes(Dataset(spark, folder).readings)


def resample_container_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each container's temperatures to five-minute intervals for charts and audits."""
    return temperatures.resample_temperatures(Dataset(spark, folder).readings)


def climate_outlier_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an outlier score for each temperature and humidity pair within its container type."""
    dataset = Dataset(spark, folder)
    return temperatures.climate_outliers(dataset.readings, dataset.containers)
