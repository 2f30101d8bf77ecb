"""The four panels of the operations dashboard."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborspark.operators import views
from harborspark.operators.kpis import port_kpis
from harborspark.operators.listings import open_anomaly_feed
from harborspark.operators.port import PortState
from harborspark.scaling.frames import union_by_name
from harborspark.settings import Limits, LookbackWindows


@dataclass(frozen=True)
class Dashboard:
    """DataFrames backing the KPI, zone health, open-anomaly feed and sensor health panels."""

    kpis: DataFrame
    zones: DataFrame
    feed: DataFrame
    sensors: DataFrame

    @classmethod
    def of(
        cls,
        port: PortState,
        as_of: datetime,
        limits: Limits = Limits(),
        lookbacks: LookbackWindows = LookbackWindows(),
    ) -> "Dashboard":
        """Build all panels from the same port state and ``as_of`` time."""
        health = views.sensor_health(port.sensors, port.sensor_events, as_of, lookbacks)
        return cls(
            kpis=port_kpis(port),
            zones=views.zone_live_stats(
                port.sensors, port.sensor_events, as_of, lookbacks
            ),
            feed=open_anomaly_feed(
                port.anomalies, as_of, ties=("sensor_id", "anomaly_type", "id")
            ),
            sensors=views.with_health_bands(health, limits),
        )

    def tiles(self) -> DataFrame:
        """Return one row per tile with its ``panel``, ``item`` and display value (``shown``)."""

        def to_tiles(
            panel: str, df: DataFrame, item_col: str, *display_cols: str
        ) -> DataFrame:
            return df.select(
                F.lit(panel).alias("panel"),
                F.col(item_col).cast("string").alias("item"),
                F.concat_ws("/", *display_cols).alias("shown"),
            )

        counts = self.kpis.unpivot([], self.kpis.columns, "name", "count")
        health_cols = ("battery_band", "signal_band", "status")
        return union_by_name(
            [
                to_tiles("kpi", counts, "name", "count"),
                to_tiles("zone", self.zones, "zone", "health"),
                to_tiles(
                    "feed", self.feed, "list_rank", "anomaly_type", "sensor_id", "age"
                ),
                to_tiles("sensor", self.sensors, "sensor_id", *health_cols),
            ]
        )
