"""Neighbour searches on dense data match a brute-force comparison of all pairs."""

import math
import random

import pyarrow.parquet as pq
import pytest

from harborspark.analytics import contacts, groups
from harborspark.functions.geo import METRES_PER_DEGREE
from harborspark.plans.cross_checks import load_cross_check_sql
from tests.support import assert_same_rows, at, readings, run_duckdb


def make_gps_reading(
    container_id: str, north_m: float, east_m: float, **overrides
) -> dict:
    return {
        "container_id": container_id,
        "latitude": 33.65 + north_m / METRES_PER_DEGREE,
        "longitude": -7.85 + east_m / METRES_PER_DEGREE / math.cos(math.radians(33.65)),
        **overrides,
    }


def run_brute_force_query(readings_df, plan_name: str, data_dir):
    pq.write_table(readings_df.toArrow(), data_dir / "sensor_readings.parquet")
    return run_duckdb(data_dir, load_cross_check_sql(plan_name))


def test_contacts_in_dense_cells_match_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(contacts, "OPEN_PATCH_SPOTS", 8)
    rng = random.Random(0)
    readings_df = readings(
        spark,
        *(
            make_gps_reading(
                container_id,
                rng.gauss(0, 2),
                rng.gauss(east_m, 2),
                event_timestamp=at(rng.randrange(start, start + 25)),
                temperature=rng.choice([20.0, 90.0]),
            )
            for container_id, east_m, start in [
                ("A", 0, 0),
                ("B", 1, 20),
                ("C", 30, 0),
                ("D", 56, 5),
            ]
            for _ in range(200)
        ),
    )
    expected = run_brute_force_query(
        readings_df, "containers_near_overheating", tmp_path
    )
    assert_same_rows(contacts.containers_near_overheating(readings_df), expected)


@pytest.mark.parametrize("gap_m", [14.99, 15.01])
def test_stacks_connected_only_through_non_extreme_points(spark, tmp_path, gap_m):
    # Each pair of rings is closest at an angle between the eight directions used to select
    # extreme points, so comparing only those points would miss the connection.
    radius, angle_step = 2.0, 2 * math.pi / 16
    rows = []
    for pair in range(8):
        for ring in range(2):
            centre_offset_m = ring * (2 * radius + gap_m)
            north, east = centre_offset_m * math.sin(
                angle_step
            ), 103 * pair + centre_offset_m * math.cos(angle_step)
            rows += [
                make_gps_reading(
                    f"{pair}-{ring}-{step}",
                    north + radius * math.sin(step * angle_step),
                    east + radius * math.cos(step * angle_step),
                )
                for step in range(16)
            ]
    readings_df = readings(spark, *rows)
    stacks = groups.container_stacks(readings_df).toArrow()
    assert_same_rows(
        stacks, run_brute_force_query(readings_df, "container_stack_clusters", tmp_path)
    )
    assert set(stacks["stack_size"].to_pylist()) == {32 if gap_m < 15 else 16}


def test_scattered_stacks_are_found_without_broadcasting_cells(
    spark, tmp_path, monkeypatch, capsys
):
    original_neighbouring_cells = groups._neighbouring_cells

    def explain_neighbouring_cells(*args):
        pairs_df = original_neighbouring_cells(*args)
        pairs_df.explain()
        return pairs_df

    monkeypatch.setattr(groups, "_neighbouring_cells", explain_neighbouring_cells)
    rng = random.Random(0)
    rows = (
        make_gps_reading(str(i), rng.uniform(0, 250), rng.uniform(0, 250))
        for i in range(250)
    )
    readings_df = readings(spark, *rows)
    stacks_df = groups.container_stacks(readings_df)
    assert_same_rows(
        stacks_df,
        run_brute_force_query(readings_df, "container_stack_clusters", tmp_path),
    )
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan
