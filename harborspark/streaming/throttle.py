"""Rate-limit alerts to one per sensor and anomaly type per cooldown period."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from harborspark.operators.alerts import AlertWording, render_alerts
from harborspark.scaling.frames import union_by_name
from harborspark.scaling.ordered import Ordered, last_non_null
from harborspark.scaling.spacing import mark_kept_by_interval
from harborspark.settings import Limits
from harborspark.sources.scratch import ScratchSpace
from harborspark.sources.store import Store, Transaction
from harborspark.streaming.runner import start_transactional_query
from harborspark.tables import ALERT_OUTBOX, Table

THROTTLE_KEY = ["sensor_id", "anomaly_type"]

THROTTLED_OUTBOX = Table(
    "throttled_outbox",
    f"{ALERT_OUTBOX.ddl}, alerted_at timestamp, suppressed_before bigint",
)
THROTTLE_STATE = Table(
    "alert_pauses",
    "sensor_id string, anomaly_type string, alerted_at timestamp, suppressed_since bigint",
    key=tuple(THROTTLE_KEY),
)


def throttle(
    anomalies_df: DataFrame,
    state_df: DataFrame,
    cooldown: timedelta,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the alerts to emit, with counts of the anomalies suppressed before and since each.

    ``state_df`` holds each key's latest alert from earlier batches. That row sorts before the key's
    new anomalies and is returned with a null ``anomaly_id``. ``is_last`` marks the rows that form
    the updated state.
    """
    batch_state_df = state_df.join(
        anomalies_df.select(*THROTTLE_KEY).distinct(), THROTTLE_KEY, "left_semi"
    )
    candidates_df = anomalies_df.select(
        *THROTTLE_KEY,
        F.lit(True).alias("is_new"),
        F.col("created_at").alias("alerted_at"),
        F.col("id").alias("anomaly_id"),
    )
    order_cols = ["is_new", "alerted_at", "anomaly_id"]
    marked_df = mark_kept_by_interval(
        scratch.keep(union_by_name([candidates_df, batch_state_df])),
        THROTTLE_KEY,
        order_cols,
        "alerted_at",
        cooldown,
    )
    emitted_alert = F.when(F.col("is_kept"), F.struct("alerted_at", "anomaly_id"))
    forward_filled = Ordered.by(
        scratch.keep(marked_df), THROTTLE_KEY, order_cols
    ).with_columns(alert=last_non_null(emitted_alert))
    suppressed_count = F.count_if(~F.col("is_kept")) + F.zeroifnull(
        F.sum("suppressed_since")
    )
    alerts_df = forward_filled.rows.groupBy(*THROTTLE_KEY, "alert").agg(
        suppressed_count.alias("suppressed_since")
    )

    # Alerts are at least one cooldown apart, so window partitions stay small at any anomaly volume.
    alert_window = Window.partitionBy(*THROTTLE_KEY).orderBy("alert")
    return alerts_df.select(
        *THROTTLE_KEY,
        "alert.*",
        "suppressed_since",
        F.lag("suppressed_since", default=0)
        .over(alert_window)
        .alias("suppressed_before"),
        F.isnull(F.lead("alert").over(alert_window)).alias("is_last"),
    )


def start_alert_throttle(
    anomalies_df: DataFrame,
    store: Store,
    cooldown: timedelta = timedelta(minutes=15),
    limits: Limits = Limits(),
    wording: AlertWording = AlertWording(),
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a streaming query that appends rate-limited alerts to ``THROTTLED_OUTBOX``.

    Anomalies are expected to arrive in creation order.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        scratch = txn.scratch
        alerts_df = scratch.keep(
            throttle(batch_df, txn.before.read(THROTTLE_STATE), cooldown, scratch)
        )
        txn.upsert(THROTTLE_STATE, alerts_df.where("is_last"))
        messages_df = render_alerts(batch_df, limits, wording).select(
            "anomaly_id", "message"
        )
        txn.append(THROTTLED_OUTBOX, alerts_df.join(messages_df, "anomaly_id"))

    return start_transactional_query(
        anomalies_df, store, "throttle", process_batch, interval
    )
