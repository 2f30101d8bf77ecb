"""Match open anomalies with their resolution requests to track missed deadlines."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from harborspark.functions.logic import first_matching_label
from harborspark.functions.time import DAY, timestamp_literal, add_duration
from harborspark.operators.resolutions import filter_valid_requests
from harborspark.scaling.frames import union_by_name
from harborspark.sources.store import Store
from harborspark.streaming.runner import use_disk_state_store, start_upsert_query
from harborspark.tables import Table

DEADLINES = Table(
    "deadlines",
    "id string, severity string, deadline timestamp, first_request_at timestamp",
    key=("id",),
)


def compute_deadlines(
    anomalies: DataFrame, requests: DataFrame, time_limit: timedelta = DAY
) -> DataFrame:
    """Return each open anomaly with its ``deadline`` and ``first_request_at``.

    Accepts batch or streaming inputs and aggregates their union by id, keeping one small state row
    per id. A stream-stream outer join would require watermarks, which drop late rows, and would
    keep every duplicate request in state.
    """
    open_anomalies = anomalies.where(~F.col("is_resolved")).select(
        "id", "severity", add_duration("detected_at", time_limit).alias("deadline")
    )
    deadlines = (
        union_by_name(
            [
                open_anomalies,
                filter_valid_requests(requests).select("id", "requested_at"),
            ]
        )
        .groupBy("id")
        .agg(
            F.max("severity").alias("severity"),
            F.max("deadline").alias("deadline"),
            F.min("requested_at").alias("first_request_at"),
        )
    )
    return deadlines.where(F.isnotnull("deadline"))


def with_outcome(deadlines: DataFrame, as_of: datetime) -> DataFrame:
    """Add an ``outcome`` column evaluated at ``as_of``: on_time, late, overdue or pending."""
    outcome_conditions = {
        "on_time": F.col("first_request_at") <= F.col("deadline"),
        "late": F.isnotnull("first_request_at"),
        "overdue": F.col("deadline") < timestamp_literal(as_of),
    }
    return deadlines.withColumn(
        "outcome", first_matching_label(outcome_conditions, otherwise="pending")
    )


def start_deadline_tracking(
    anomalies: DataFrame,
    requests: DataFrame,
    store: Store,
    time_limit: timedelta = DAY,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Upsert ``DEADLINES`` as either stream advances. A request may arrive before its anomaly."""
    deadlines = compute_deadlines(anomalies, requests, time_limit)
    with use_disk_state_store(deadlines.sparkSession):
        return start_upsert_query(deadlines, store, DEADLINES, interval)
