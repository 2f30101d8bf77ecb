"""A consistent snapshot of the five monitoring tables and its state transitions."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from harborspark.operators import liveness
from harborspark.operators.events import project_events
from harborspark.operators.resolutions import resolve_anomalies
from harborspark.operators.rules import detect_rule_anomalies
from harborspark.operators.state import upsert_containers, upsert_sensors
from harborspark.settings import Limits


@dataclass(frozen=True)
class PortState:
    """Point-in-time state of the port. Each transition returns a new state and writes nothing."""

    sensors: DataFrame
    containers: DataFrame
    vessels: DataFrame
    sensor_events: DataFrame
    anomalies: DataFrame

    def after_readings(
        self, assessed_readings: DataFrame, limits: Limits = Limits()
    ) -> "PortState":
        """Return the state after applying readings assessed against this state's containers."""
        return replace(
            self,
            sensors=upsert_sensors(self.sensors, assessed_readings),
            containers=upsert_containers(self.containers, assessed_readings),
            sensor_events=self.sensor_events.unionByName(
                project_events(assessed_readings)
            ),
            anomalies=self.anomalies.unionByName(
                detect_rule_anomalies(assessed_readings, limits)
            ),
        )

    def after_resolutions(self, requests: DataFrame) -> "PortState":
        """Return the state after applying resolution requests. Containers stay flagged."""
        return replace(self, anomalies=resolve_anomalies(self.anomalies, requests))

    def after_sweep(self, as_of: datetime, limits: Limits = Limits()) -> "PortState":
        """Return the state after deactivating and reporting sensors silent at ``as_of``."""
        silent_sensors = liveness.find_silent_sensors(self.sensors, as_of, limits)
        return replace(
            self,
            sensors=liveness.deactivate_sensors(self.sensors, as_of, limits),
            anomalies=self.anomalies.unionByName(
                liveness.offline_anomalies(silent_sensors, limits)
            ),
        )
