"""Spatiotemporal proximity join that finds the containers near an overheating container.

To avoid comparing all pairs, position fixes are aggregated into patches, one per container, time
slot and grid cell, and each alarm is tested against the surrounding patches. Only small patches are
expanded into individual positions (``spots``). For a dense patch, its earliest and latest fixes are
tested first (``witnesses``), and it is subdivided only for the alarms whose result it could still
change. This is a branch-and-bound search, so the result is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborspark.analytics.tracks import container_fixes
from harborspark.functions.geo import Grid, bounding_box, distance_m, gap_m
from harborspark.functions.time import floor_timestamp, add_duration
from harborspark.operators.rules import high_temperature
from harborspark.scaling.frames import union_by_name
from harborspark.scaling.hot_keys import MAX_BROADCAST_ROWS, salted_join
from harborspark.settings import Limits
from harborspark.sources.scratch import ScratchSpace, materialize

OPEN_PATCH_SPOTS = 128
SPLIT_PARTS = 4

PAIR_KEYS = ["hot_container_id", "near_container_id"]


def containers_near_overheating(
    readings: DataFrame,
    radius_m: float = 50.0,
    within: timedelta = timedelta(minutes=10),
    limits: Limits = Limits(),
) -> DataFrame:
    """Return one row per pair of an overheating container and a neighbour within ``radius_m``."""
    fixes = container_fixes(readings, limits)
    grid = Grid.at_least(radius_m, limits.bounds)
    with ScratchSpace(readings.sparkSession) as scratch:
        search = _ContactSearch(radius_m, within, scratch)
        alarms = scratch.keep(search.alarms(fixes, grid, limits))
        contacts = union_by_name(
            search.run(alarms, search.spots(fixes, alarms, grid), grid)
        )
        alarm_distances = contacts.groupBy(*PAIR_KEYS, "alarm").agg(
            F.min("distance_m").alias("distance_m")
        )
        pair_stats = alarm_distances.groupBy(*PAIR_KEYS).agg(
            F.sum("alarm.readings").alias("hot_readings"),
            F.min("alarm.at").alias("first_hot_at"),
            F.max("alarm.at").alias("last_hot_at"),
            F.min("distance_m").alias("min_distance_m"),
        )
        return materialize(pair_stats)


@dataclass(frozen=True)
class _ContactSearch:
    radius_m: float
    within: timedelta
    scratch: ScratchSpace

    def alarms(self, fixes: DataFrame, grid: Grid, limits: Limits) -> DataFrame:
        """Return each distinct overheating fix once per ``area`` in which it can have contacts."""
        alarms = (
            fixes.where(high_temperature(limits).fires)
            .groupBy("container_id", "position", F.col("event_timestamp").alias("at"))
            .agg(F.count("*").alias("readings"))
        )
        slots = [
            floor_timestamp(add_duration("at", offset * self.within), self.within)
            for offset in (-1, 0, 1)
        ]
        cells = grid.cells_around(F.col("home"), self.radius_m, limits.bounds)
        return (
            alarms.withColumn("home", grid.cell(F.col("position")))
            .withColumn("cell", F.explode(cells))
            .withColumn("slot", F.explode(F.array(*slots)))
            .select(
                F.struct("slot", "cell").alias("area"),
                F.col("container_id").alias("hot_container_id"),
                F.struct("position", "at", "readings").alias("alarm"),
            )
        )

    def spots(self, fixes: DataFrame, alarms: DataFrame, grid: Grid) -> DataFrame:
        """Return distinct positions per container and time slot, with first and last timestamps.

        Overheating is normally rare, in which case a broadcast semi join limits the shuffle to
        the fixes near an alarm.
        """
        slot = floor_timestamp("event_timestamp", self.within)
        cell = grid.cell(F.col("position"))
        binned_fixes = fixes.withColumn(
            "area", F.struct(slot.alias("slot"), cell.alias("cell"))
        )
        if alarms.count() <= MAX_BROADCAST_ROWS:
            binned_fixes = binned_fixes.join(
                F.broadcast(alarms.select("area")), "area", "left_semi"
            )
        near_container_id = F.col("container_id").alias("near_container_id")
        positions = binned_fixes.groupBy("area", near_container_id, "position").agg(
            F.min("event_timestamp").alias("first_at"),
            F.max("event_timestamp").alias("last_at"),
        )
        return self.scratch.keep(positions.withColumn("slot", F.col("area.slot")))

    def run(
        self, alarms: DataFrame, positions: DataFrame, grid: Grid
    ) -> Iterator[DataFrame]:
        """Yield at least one contact per alarm and neighbour, including each pair's closest."""
        witness_contacts = []
        while True:
            cell = grid.cell(F.col("position")).alias("cell")
            positions = positions.withColumn(
                "patch", F.struct("near_container_id", "slot", cell)
            )
            candidates = self.scratch.keep(self._candidates(alarms, positions))
            small_candidates = candidates.where(F.col("spots") <= OPEN_PATCH_SPOTS)
            patches_to_expand = small_candidates.select(
                "patch", "hot_container_id", "alarm"
            )
            yield self._contacts(salted_join(patches_to_expand, positions, ["patch"]))

            dense_candidates = candidates.where(F.col("spots") > OPEN_PATCH_SPOTS)
            if dense_candidates.isEmpty():
                return
            witness_contacts.append(
                self._contacts(
                    dense_candidates.select(*PAIR_KEYS, "alarm", F.inline("witnesses"))
                )
            )
            yield witness_contacts[-1]

            alarms = self.scratch.keep(
                self._undecided(dense_candidates, union_by_name(witness_contacts))
            )
            positions = positions.withColumn("area", F.col("patch"))
            positions = self.scratch.keep(
                salted_join(
                    positions, alarms.select("area").distinct(), ["area"], "left_semi"
                )
            )
            grid = grid.finer(SPLIT_PARTS)

    def _candidates(self, alarms: DataFrame, positions: DataFrame) -> DataFrame:
        """Join each alarm to the patches of other containers that may contain a contact."""
        timed_position = F.struct("position", "first_at", "last_at")
        patches = positions.groupBy("area", "patch", "near_container_id").agg(
            F.count("*").alias("spots"),
            bounding_box(F.col("position")).alias("box"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.array(
                F.min_by(timed_position, "first_at"),
                F.max_by(timed_position, "last_at"),
            ).alias("witnesses"),
        )
        return (
            salted_join(self.scratch.keep(patches), alarms, ["area"])
            .where(
                (F.col("near_container_id") != F.col("hot_container_id"))
                & self._in_time()
            )
            .withColumn("gap_m", gap_m(F.col("alarm.position"), F.col("box")))
            .where(F.col("gap_m") <= self.radius_m)
            .withColumn(
                "witnesses",
                F.when(F.col("spots") > OPEN_PATCH_SPOTS, F.col("witnesses")),
            )
            .select(*PAIR_KEYS, "alarm", "patch", "spots", "gap_m", "witnesses")
        )

    def _contacts(self, candidate_pairs: DataFrame) -> DataFrame:
        distance = distance_m(F.col("alarm.position"), F.col("position")).alias(
            "distance_m"
        )
        pair_distances = candidate_pairs.where(self._in_time()).select(
            *PAIR_KEYS, "alarm", distance
        )
        return pair_distances.where(F.col("distance_m") <= self.radius_m)

    def _in_time(self) -> Column:
        # A slot is no longer than ``within``, so if the interval between its first and last fix
        # overlaps the alarm's time window, then one of those two fixes lies in the window.
        return (F.col("first_at") <= add_duration("alarm.at", self.within)) & (
            F.col("last_at") >= add_duration("alarm.at", -self.within)
        )

    @staticmethod
    def _undecided(
        dense_candidates: DataFrame, witness_contacts: DataFrame
    ) -> DataFrame:
        """Return the candidates that could add a contact or reduce a pair's minimum distance."""
        min_distances = witness_contacts.groupBy(*PAIR_KEYS).agg(
            F.min("distance_m").alias("closest_m")
        )
        confirmed_contacts = witness_contacts.select(
            *PAIR_KEYS, "alarm", F.lit(True).alias("proven")
        ).distinct()
        return (
            salted_join(dense_candidates, min_distances, PAIR_KEYS, "left")
            .join(confirmed_contacts, [*PAIR_KEYS, "alarm"], "left")
            .where("proven IS NULL OR gap_m < closest_m")
            .select(F.col("patch").alias("area"), "hot_container_id", "alarm")
        )
