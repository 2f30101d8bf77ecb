"""Apply operators' requests to resolve anomalies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborspark.functions.logic import any_of, first_matching_label
from harborspark.scaling.hot_keys import salted_join
from harborspark.vocabulary import MAX_LENGTHS


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Keep requests with a valid operator name and add the lowercased anomaly ID as ``id``."""
    return requests.where(_has_valid_operator_name()).withColumn(
        "id", F.lower("anomaly_id")
    )


def get_latest_requests(requests: DataFrame) -> DataFrame:
    """Return the latest valid ``request`` per anomaly, breaking ties by highest ``resolved_by``."""
    latest = F.max(F.struct("requested_at", "resolved_by"))
    return filter_valid_requests(requests).groupBy("id").agg(latest.alias("request"))


def resolve_anomalies(anomalies: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply the latest valid request to each anomaly, overwriting any existing resolution."""
    resolution_cols = {
        "is_resolved": F.col("is_resolved") | F.isnotnull("request"),
        "resolved_at": F.coalesce("request.requested_at", "resolved_at"),
        "resolved_by": F.coalesce("request.resolved_by", "resolved_by"),
    }
    joined = anomalies.join(get_latest_requests(requests), "id", "left")
    return joined.withColumns(resolution_cols).select(*anomalies.columns)


def match_requests(anomalies: DataFrame, requests: DataFrame) -> DataFrame:
    """Deduplicate requests and left join each one to the current state of its ``anomaly``.

    ``copies`` counts identical requests. ``reason`` is ``bad_name`` or ``unknown_anomaly`` for a
    rejected request, and null for one that can be applied.
    """
    deduplicated = requests.groupBy(*requests.columns).agg(F.count("*").alias("copies"))
    anomaly_state = F.struct(
        "severity", "is_resolved", "resolved_at", "resolved_by"
    ).alias("anomaly")
    reason = first_matching_label(
        {
            "bad_name": ~_has_valid_operator_name(),
            "unknown_anomaly": F.isnull("anomaly"),
        }
    )
    with_join_key = deduplicated.withColumn("id", F.lower("anomaly_id"))
    joined = salted_join(
        with_join_key, anomalies.select("id", anomaly_state), ["id"], "left"
    )
    return joined.withColumn("reason", reason)


def get_changed_resolutions(matched_requests: DataFrame) -> DataFrame:
    """Return each anomaly's latest resolution from :func:`match_requests`, skipping no-ops."""
    latest = F.max(
        F.struct(F.col("requested_at").alias("resolved_at"), "resolved_by", "anomaly")
    )
    latest_requests = (
        matched_requests.where(F.isnull("reason"))
        .groupBy("id")
        .agg(latest.alias("winner"))
    )
    already_applied = (
        F.col("anomaly.is_resolved")
        & F.col("anomaly.resolved_at").eqNullSafe(F.col("resolved_at"))
        & F.col("anomaly.resolved_by").eqNullSafe(F.col("resolved_by"))
    )
    return latest_requests.select(
        "id", F.lit(True).alias("is_resolved"), "winner.*"
    ).where(~already_applied)


def filter_refused_requests(matched_requests: DataFrame) -> DataFrame:
    """Keep only the rejected requests from the output of :func:`match_requests`."""
    return matched_requests.where(F.isnotnull("reason")).drop("id", "anomaly")


def find_refused_requests(anomalies: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the distinct requests that cannot be applied, with their rejection ``reason``."""
    return filter_refused_requests(match_requests(anomalies, requests))


def _has_valid_operator_name() -> Column:
    return any_of([F.length("resolved_by").between(1, MAX_LENGTHS["resolved_by"])])
