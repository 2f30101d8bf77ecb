"""Cluster sensors by behaviour for maintenance planning."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborspark.sources.scratch import materialize


def behaviour_segments(
    readings: DataFrame, num_clusters: int = 5, starts: int = 8
) -> DataFrame:
    """Return each sensor's reading count, mean battery level, mean signal and ``cluster_id``.

    A single k-means run can converge to a poor local optimum, so ``starts`` models are fitted in
    parallel and the one with the lowest training cost is used. Each trains on one row per sensor.
    """
    profiles = materialize(
        readings.groupBy("sensor_id")
        .agg(
            F.count("*").alias("readings"),
            F.avg("battery_level").alias("avg_battery"),
            F.avg("signal_strength").alias("avg_signal"),
        )
        .dropna()
    )
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", F.lit(0))
    features = [F.col("avg_battery"), F.col("avg_signal"), F.log("readings")]
    training_df = profiles.withColumn(
        "features", _standardise_features(profiles, features)
    )

    @inheritable_thread_target(readings.sparkSession)
    def fit_model(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, tol=0.01, predictionCol="cluster_id"
        ).fit(training_df)

    with ThreadPoolExecutor(starts) as pool:
        best_model = min(
            pool.map(fit_model, range(starts)),
            key=lambda model: model.summary.trainingCost,
        )
    return best_model.transform(training_df).drop("features")


def _standardise_features(profiles: DataFrame, features: list[Column]) -> Column:
    """Return a vector of ``features`` scaled to mean 0 and variance 1; constant ones become 0."""
    stats = profiles.select(
        [F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in features]
    ).first()
    scaled = [
        (feature - mean) / stddev if has_variance else F.lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(features, stats)
    ]
    return array_to_vector(F.array(*scaled))
