"""Predict which working machines are about to report a fault."""

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harborspark.functions.logic import any_of
from harborspark.functions.time import HOUR, floor_timestamp, add_duration, to_micros
from harborspark.operators.rules import equipment_error_rule
from harborspark.vocabulary import EVENT_ORDER

WORKING_STATUSES = ("ACTIVE", "IDLE")
FEATURES = ("load", "wear", "recent_load", "fault_share")


def build_fault_examples(
    readings: DataFrame,
    slot_duration: timedelta = timedelta(minutes=10),
    horizon: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Build one labelled example per machine and time slot that ends in a working status.

    Each example has ``FEATURES`` and the label ``faulted``, which is true if a fault follows within
    ``horizon``. An example is the last status in its slot and its features use only that slot and
    earlier ones, so no future data leaks in. Window functions run over one row per slot,
    regardless of how many readings the machine sends.
    """
    is_fault = equipment_error_rule().fires
    status_record = F.struct(*EVENT_ORDER, "equipment_status", "load_percentage")
    slot_stats = (
        readings.where(F.isnotnull("equipment_status"))
        .groupBy(
            "sensor_id",
            F.unix_micros(floor_timestamp("event_timestamp", slot_duration)).alias(
                "slot"
            ),
        )
        .agg(
            F.max(status_record).alias("last"),
            F.min(F.when(is_fault, F.col("event_timestamp"))).alias("first_fault_at"),
            F.avg(is_fault.cast("int")).alias("fault_share"),
            F.avg("load_percentage").alias("mean_load"),
            F.max("operating_hours").alias("hours"),
        )
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("slot")
    next_fault_at = F.min("first_fault_at").over(
        sensor_window.rangeBetween(1, to_micros(horizon + slot_duration))
    )
    examples = slot_stats.select(
        "last.seq",
        "sensor_id",
        "last.event_timestamp",
        "last.equipment_status",
        any_of([next_fault_at <= add_duration("last.event_timestamp", horizon)]).alias(
            "faulted"
        ),
        F.col("last.load_percentage").alias("load"),
        F.max("hours").over(sensor_window).alias("wear"),
        F.avg("mean_load")
        .over(sensor_window.rangeBetween(-to_micros(HOUR), 0))
        .alias("recent_load"),
        F.avg("fault_share").over(sensor_window).alias("fault_share"),
    )
    return examples.where(F.col("equipment_status").isin(*WORKING_STATUSES)).drop(
        "equipment_status"
    )


def score_fault_risk(training: DataFrame, cases: DataFrame) -> DataFrame:
    """Add ``risk`` to ``cases``: the fault probability from a model fitted to ``training``.

    The risk is the mean of two logistic regressions, one on all features and one on load alone.
    Wear and fault share barely vary within a machine, so they can overfit on a small fleet, and
    the load-only model limits that effect. Missing features are imputed with their training mean.
    If the training set contains only one class, no model is fitted and the risk is constant.
    """
    stats = training.agg(
        F.count("*").alias("cases"),
        F.count_if("faulted").alias("faults"),
        *(F.zeroifnull(F.avg(name)).alias(name) for name in FEATURES),
    ).first()
    if stats.faults in (0, stats.cases):
        return cases.withColumn("risk", F.lit((stats.faults + 1) / (stats.cases + 2)))

    imputed_features = {name: F.coalesce(name, F.lit(stats[name])) for name in FEATURES}
    full_model_risk = _fit_logistic_regression(
        training, list(imputed_features.values()), lasso=0.5 / stats.cases**0.5
    )
    load_model_risk = _fit_logistic_regression(
        training, [imputed_features["load"]], lasso=0.0
    )
    return cases.withColumn("risk", (full_model_risk + load_model_risk) / 2)


def _fit_logistic_regression(
    training: DataFrame, features: list[Column], lasso: float
) -> Column:
    """Fit a logistic regression to ``faulted`` and return its predicted probability as a Column."""
    examples = training.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("faulted").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=lasso, elasticNetParam=1.0, tol=1e-4).fit(
        examples
    )
    weights = model.coefficients.toArray().tolist()
    log_odds = model.intercept + sum(
        feature * weight for feature, weight in zip(features, weights)
    )
    return 1 / (1 + F.exp(-log_odds))
