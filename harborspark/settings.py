"""Thresholds and time windows that can be configured per port."""

from dataclasses import dataclass
from datetime import timedelta


@dataclass(frozen=True)
class PortBounds:
    """The bounding box of valid positions, in degrees. Bounds are inclusive."""

    south: float = 33.0
    north: float = 34.5
    west: float = -8.5
    east: float = -7.0

    def __post_init__(self):
        if not (
            -90 < self.south < self.north < 90 and -180 <= self.west < self.east <= 180
        ):
            raise ValueError(f"not a box on the globe: {self}")


@dataclass(frozen=True)
class Limits:
    """Anomaly thresholds for readings and offline sensors. A value equal to a threshold passes."""

    max_temperature: float = 85.0
    min_battery: float = 15.0
    max_speed_kmh: float = 25.0
    max_movement_m: float = 200.0
    speed_limited_zones: tuple[str, ...] = (
        "YARD_NORTH",
        "YARD_SOUTH",
        "GATE_ENTRY",
        "GATE_EXIT",
        "WAREHOUSE_1",
        "WAREHOUSE_2",
    )
    bounds: PortBounds = PortBounds()
    offline_minutes: int = 5
    sweep_seconds: int = 60

    @property
    def offline_after(self) -> timedelta:
        """How long a sensor can go without reporting before it is considered offline."""
        return timedelta(minutes=self.offline_minutes)

    @property
    def sweep_period(self) -> timedelta:
        """The interval between offline sensor checks, which align to its multiples in UTC."""
        return timedelta(seconds=self.sweep_seconds)


@dataclass(frozen=True)
class LookbackWindows:
    """The lookback window of each live view, relative to its ``as_of`` time."""

    zone_stats: timedelta = timedelta(hours=1)
    sensor_health: timedelta = timedelta(hours=1)
    positions: timedelta = timedelta(minutes=15)
    anomalies: timedelta = timedelta(hours=24)
