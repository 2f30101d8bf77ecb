"""Test sketch error bounds and compare fitted models with exact results or held-out data."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from harborspark.analytics import fault_risk, segments, sketches, temperatures, zone_map
from harborspark.plans import cargo, devices, operations
from harborspark.plans.workspace import Period
from harborspark.sources.dataset import Dataset
from harborspark.tables import CONTAINERS
from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    frame,
    readings,
    run_duckdb,
)


def compute_exact_result(folder: str, sql: str) -> pd.DataFrame:
    return run_duckdb(folder, sql).to_pandas()


def join_with_expected(
    result_df, expected: pd.DataFrame, join_keys: list[str]
) -> pd.DataFrame:
    """Join actual and expected results, asserting that they have the same keys."""
    actual = result_df.toArrow().to_pandas()
    joined = actual.merge(
        expected, on=join_keys, suffixes=("", "_exact"), validate="one_to_one"
    )
    assert len(joined) == len(actual) == len(expected) > 0
    return joined


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def test_approx_distinct_counts_are_within_error_bounds(spark, folder):
    expected_sql = """
        SELECT grain, zone, if(grain = 'all', NULL, date_trunc(
                   if(grain = 'hour', 'hour', 'day'), event_timestamp)) AS period_start,
               count(*) AS readings, count(DISTINCT sensor_id) AS sensors,
               count(DISTINCT nullif(container_id, '')) AS containers
        FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain FROM sensor_readings) GROUP BY ALL
    """
    result_df = operations.approx_distinct_reporters(spark, folder)
    joined = join_with_expected(
        result_df,
        compute_exact_result(folder, expected_sql),
        ["grain", "zone", "period_start"],
    )
    assert (joined.readings == joined.readings_exact).all()
    np.testing.assert_allclose(joined.approx_sensors, joined.sensors, rtol=0.05)
    np.testing.assert_allclose(joined.approx_containers, joined.containers, rtol=0.05)


def test_approx_quantiles_are_within_rank_error_bounds(spark, folder):
    values = compute_exact_result(folder, "FROM sensor_readings").melt(
        "zone", sketches.QUANTILE_MEASURES
    )
    groups = values.fillna({"zone": ""}).dropna().groupby(["zone", "variable"]).value
    estimates = operations.approx_measure_quantiles(spark, folder).collect()
    assert len(estimates) == 5 * len(groups)
    for zone, measure, percentile, count, estimate in estimates:
        group = groups.get_group((zone or "", measure))
        assert count == len(group)
        assert (group == estimate).any()
        assert (group < estimate).sum() <= (percentile / 100 + 0.002) * count + 1
        assert (group <= estimate).sum() >= (percentile / 100 - 0.002) * count - 1


def test_heavy_hitters_are_within_error_bounds(spark, folder):
    exact_counts = compute_exact_result(
        folder,
        """SELECT *, count(*) AS readings FROM (
               SELECT date_trunc('hour', received_at) AS hour_start,
                      count(*) OVER (PARTITION BY date_trunc('hour', received_at)) AS hour_readings,
                      unnest(['sensor', 'container', 'vessel']) AS entity_kind,
                      unnest([sensor_id, container_id, vessel_id]) AS entity_id
               FROM sensor_readings)
           WHERE entity_id <> '' GROUP BY ALL""",
    )
    actual = operations.approx_heavy_reporters(spark, folder).toArrow().to_pandas()
    joined = exact_counts.merge(actual, how="outer", validate="one_to_one")
    is_reported = joined.approx_readings.notna()
    share = joined.readings / joined.hour_readings
    assert is_reported[share >= 0.01].all()
    assert (share[is_reported] >= 0.008).all()
    assert (
        (joined.approx_readings - joined.readings).abs() / joined.hour_readings
    ).max() <= 0.002


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    readings_df = spark.range(400_000).selectExpr(
        "timestamp_seconds(id % 2 * 3600) AS received_at",
        """CASE WHEN id % 2000 < 20 THEN 'one percent' WHEN id % 2000 < 34 THEN 'just too light'
                WHEN id % 2000 < 700 THEN 'gateway' ELSE string(id) END AS sensor_id""",
        "IF(id % 3 = 0, '', NULL) AS container_id",
        "string(id DIV 2 % 100) AS vessel_id",
    )
    actual = sketches.heavy_reporters(readings_df).toArrow().to_pandas()
    expected_counts = {"one percent": 2000, "gateway": 66_600} | {
        str(n): 2000 for n in range(100)
    }
    assert sorted(actual.entity_id) == sorted(2 * list(expected_counts))
    assert set(actual.hour_readings) == {200_000}
    np.testing.assert_allclose(
        actual.approx_readings, actual.entity_id.map(expected_counts), atol=400
    )


def test_sensor_offsets_match_direct_least_squares_solution(spark, folder):
    observations = compute_exact_result(
        folder,
        """SELECT container_id || '/' || epoch_us(event_timestamp) // 600000000 AS cell, sensor_id,
                  avg(temperature) AS mean
           FROM sensor_readings WHERE container_id <> '' AND temperature BETWEEN -30 AND 85
           GROUP BY 1, 2 QUALIFY count(*) OVER (PARTITION BY cell) > 1""",
    )
    sensor_dummies, cell_dummies = (
        pd.get_dummies(observations[name], dtype=float)
        for name in ("sensor_id", "cell")
    )
    design = np.hstack([sensor_dummies, cell_dummies])
    penalty = np.diag([1.0] * sensor_dummies.shape[1] + [0.0] * cell_dummies.shape[1])
    solution = np.linalg.solve(
        design.T @ design + penalty, design.T @ observations["mean"]
    )
    expected = (
        sensor_dummies.sum().rename_axis("sensor_id").reset_index(name="observations")
    )
    expected["offset"] = solution[: sensor_dummies.shape[1]]

    joined = join_with_expected(
        devices.sensor_offset_calibration(spark, folder), expected, ["sensor_id"]
    )
    assert (joined.observations == joined.observations_exact).all()
    np.testing.assert_allclose(joined.offset_celsius, joined.offset, atol=0.01)


def test_battery_forecast_matches_per_sensor_linear_regression(
    spark, folder, tiny_slices
):
    points = compute_exact_result(
        folder,
        """FROM sensor_readings WHERE battery_level IS NOT NULL
           AND abs(epoch_us(received_at) - epoch_us(event_timestamp)) < 3600000000
           ORDER BY event_timestamp, seq""",
    )
    fits = []
    for sensor_id, series in points.groupby("sensor_id"):
        replacements = series.index[
            (series.battery_level >= 90) & (series.battery_level.shift() < 50)
        ]
        cycle = series.loc[max(replacements, default=0) :]
        if cycle.event_timestamp.nunique() >= 5:
            hours = (cycle.event_timestamp - Period().end).dt.total_seconds() / 3600
            slope, level = np.polyfit(hours, cycle.battery_level, 1)
            hours_to_low = (
                0 if level <= 15 else np.nan if slope > -0.01 else (15 - level) / slope
            )
            fits.append((sensor_id, len(cycle), slope, level, hours_to_low))
    columns = ["points", "slope_per_hour", "fitted_level", "hours_to_low"]
    expected = pd.DataFrame(fits, columns=["sensor_id", *columns])
    joined = join_with_expected(
        devices.battery_depletion_forecast(spark, folder), expected, ["sensor_id"]
    )
    for column in columns:
        np.testing.assert_allclose(
            joined[column], joined[f"{column}_exact"], rtol=1e-6, atol=1e-8
        )


def test_climate_scores_match_squared_mahalanobis_distance(spark, folder, tiny_slices):
    climate_readings = compute_exact_result(
        folder,
        """SELECT seq, coalesce(container_type, '?') AS kind, temperature, humidity
           FROM sensor_readings JOIN containers USING (container_id)
           WHERE container_id <> '' AND temperature + humidity IS NOT NULL""",
    )
    scored_groups = []
    for _, group in climate_readings.groupby("kind"):
        measures = group[["temperature", "humidity"]]
        baseline = measures[group.temperature.between(-30, 85)]
        if len(baseline) >= 30:
            centered = (measures - baseline.mean()).to_numpy()
            scores = (centered @ np.linalg.inv(baseline.cov()) * centered).sum(1)
            scored_groups.append(group.assign(score=scores))
    joined = join_with_expected(
        cargo.climate_outlier_scores(spark, folder), pd.concat(scored_groups), ["seq"]
    )
    np.testing.assert_allclose(joined.score, joined.score_exact, rtol=1e-7)
    assert (joined.is_outlier == (joined.score_exact > 13.82)).all()


def test_container_types_with_singular_covariance_are_not_scored(spark):
    container_rows = (
        {"container_id": name, "container_type": name} for name in ("flat", "tied")
    )
    constant_rows = (
        {"container_id": "flat", "temperature": 0.1, "humidity": n / 7}
        for n in range(40)
    )
    collinear_rows = (
        {"container_id": "tied", "temperature": n / 3, "humidity": n / 7}
        for n in range(40)
    )
    readings_df = readings(spark, *constant_rows, *collinear_rows)
    assert temperatures.climate_outliers(
        readings_df, frame(spark, CONTAINERS, *container_rows)
    ).isEmpty()


def score_held_out_cases(spark, folder: str) -> pd.DataFrame:
    """Return scored held-out examples with their load, after checking their selection and labels."""
    expected_sql = """
        SELECT seq, coalesce(load_percentage, 0) AS load, EXISTS (
            FROM sensor_readings AS later
            WHERE later.sensor_id = last.sensor_id
              AND later.equipment_status IN ('ERROR', 'OFFLINE')
              AND later.event_timestamp > last.event_timestamp
              AND later.event_timestamp <= last.event_timestamp + INTERVAL 30 MINUTE) AS faulted
        FROM (SELECT DISTINCT ON (sensor_id, time_bucket(INTERVAL 10 MINUTE, event_timestamp)) *
              FROM sensor_readings WHERE equipment_status IS NOT NULL
              ORDER BY event_timestamp DESC, seq DESC) AS last
        WHERE equipment_status IN ('ACTIVE', 'IDLE')
          AND event_timestamp >= '2026-06-01 03:00:00' AND event_timestamp < '2026-06-01 05:30:00'
    """
    result_df = devices.equipment_fault_prediction(spark, folder)
    joined = join_with_expected(
        result_df, compute_exact_result(folder, expected_sql), ["seq"]
    )
    assert (joined.faulted == joined.faulted_exact).all()
    assert joined.risk.between(0, 1).all()
    return joined


def test_fault_risk_stays_near_base_rate_when_faults_are_random(spark, awkward_data):
    scored = score_held_out_cases(spark, awkward_data)
    assert abs(scored.risk.mean() - scored.faulted.mean()) < 0.15


def test_fault_risk_is_constant_when_training_data_has_no_faults(spark):
    examples_df = fault_risk.build_fault_examples(
        readings(spark, {"equipment_status": "IDLE"})
    )
    assert collect_column(
        fault_risk.score_fault_risk(examples_df, examples_df), "risk"
    ) == [1 / 3]


def test_fault_risk_auc_is_no_worse_than_load_baseline_on_held_out_data(
    spark, sample_data
):
    scored = score_held_out_cases(spark, sample_data)
    assert (
        compute_roc_auc(scored.faulted, scored.risk)
        >= compute_roc_auc(scored.faulted, scored.load) - 0.02
    )


def test_fault_features_do_not_leak_future_data(spark, sample_data):
    readings_df = Dataset(spark, sample_data).readings
    before_cutoff = F.col("event_timestamp") < at(200)
    assert_same_rows(
        fault_risk.build_fault_examples(readings_df)
        .where(before_cutoff)
        .drop("faulted"),
        fault_risk.build_fault_examples(readings_df.where(before_cutoff)).drop(
            "faulted"
        ),
    )


def test_zone_model_outperforms_single_grid_baseline_on_held_out_data(
    spark, sample_data
):
    baseline_sql = """
        WITH placed AS (
            SELECT seq, zone, floor(latitude * 1000) AS y, floor(longitude * 1000) AS x,
                   zone IS NOT NULL AND received_at < '2026-06-01 04:00:00' AS trains
            FROM sensor_readings
            WHERE latitude BETWEEN 33 AND 34.5 AND longitude BETWEEN -8.5 AND -7)
        SELECT seq, commonest FROM placed
        LEFT JOIN (SELECT y, x, mode(zone) AS commonest FROM placed WHERE trains GROUP BY ALL)
            USING (y, x)
        WHERE NOT trains
    """
    result_df = devices.zone_from_position(spark, sample_data)
    joined = join_with_expected(
        result_df, compute_exact_result(sample_data, baseline_sql), ["seq"]
    )
    assert joined.predicted_zone.notna().all()
    labeled = joined[joined.zone.notna()]
    assert (labeled.predicted_zone == labeled.zone).mean() > (
        labeled.commonest == labeled.zone
    ).mean()


def test_zone_model_handles_disjoint_areas_and_label_noise(spark):
    def make_readings(*points: tuple):
        return readings(
            spark,
            *(
                {"latitude": lat, "longitude": -8.0, "zone": zone}
                for lat, zone in points
            ),
        )

    areas = [(33.60, "QUAY_B"), (33.61, "YARD_NORTH"), (33.62, "QUAY_B")]
    model = zone_map.learn_zone_map(make_readings(*areas, *areas, (33.60, "QUAY_A")))
    predictions_df = zone_map.predict_zones(
        make_readings(*((lat + 0.0001, None) for lat, _ in areas)), model
    )
    assert collect_column(predictions_df, "predicted_zone") == [
        zone for _, zone in areas
    ]


def test_zone_is_predicted_at_port_corner_farthest_from_training_data(spark):
    train_df = readings(spark, {"latitude": 33.0, "longitude": -8.5, "zone": "QUAY_A"})
    test_df = readings(spark, {"latitude": 34.5, "longitude": -7.0})
    predictions_df = zone_map.predict_zones(test_df, zone_map.learn_zone_map(train_df))
    assert collect_column(predictions_df, "predicted_zone") == ["QUAY_A"]


def test_cluster_inertia_is_close_to_best_of_many_kmeans_restarts(spark, sample_data):
    sensors = (
        devices.sensor_behaviour_clusters(spark, sample_data).toArrow().to_pandas()
    )
    features = np.column_stack(
        [sensors.avg_battery, sensors.avg_signal, np.log(sensors.readings)]
    )
    points = (features - features.mean(0)) / features.std(0)

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == label].mean(0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(2)

    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(200):
        labels = (
            ((points[:, None] - rng.choice(points, 5, replace=False)) ** 2)
            .sum(2)
            .argmin(1)
        )
        for _ in range(20):
            labels = compute_squared_distances(labels).argmin(1)
        best_inertia = min(best_inertia, compute_squared_distances(labels).min(1).sum())

    assert set(sensors.cluster_id) == set(range(5))
    distances = compute_squared_distances(sensors.cluster_id.to_numpy())
    assert (distances.argmin(1) == sensors.cluster_id).mean() >= 0.95
    assert (
        distances[np.arange(len(sensors)), sensors.cluster_id].sum()
        <= 1.1 * best_inertia
    )


def test_finds_well_separated_clusters_and_excludes_sensors_with_missing_features(
    spark,
):
    profiles = [
        (10.0, -90.0),
        (10.0, -40.0),
        (50.0, -65.0),
        (90.0, -90.0),
        (90.0, -40.0),
    ]
    rows = (
        {
            "sensor_id": f"{profile_id}-{n}",
            "battery_level": level + n,
            "signal_strength": signal - n,
        }
        for profile_id, (level, signal) in enumerate(profiles)
        for n in range(4)
    )
    readings_df = readings(spark, *rows, {"sensor_id": "mute", "battery_level": 5.0})
    clustered_rows = segments.behaviour_segments(readings_df).collect()
    assignments = {(row.sensor_id[0], row.cluster_id) for row in clustered_rows}
    assert sorted(profile_id for profile_id, _ in assignments) == list("01234")
    assert sorted(cluster_id for _, cluster_id in assignments) == list(range(5))


def test_identical_sensors_form_one_cluster(spark):
    identical_rows = (
        {"sensor_id": name, "battery_level": 0.1, "signal_strength": -70.0}
        for name in "ABC"
    )
    clustered_df = segments.behaviour_segments(
        readings(spark, *identical_rows), starts=1
    )
    assert collect_column(clustered_df, "cluster_id", "sensor_id") == [0, 0, 0]
