"""Test the relational export against the embedded database that ships with Spark."""

from harborspark import tables
from harborspark.jobs import anomalies, compaction, steps
from harborspark.plans import serving
from harborspark.plans.serving import export_to_relational_store
from harborspark.settings import Limits
from tests.support import at, collect_column, frame, readings, make_uuid


def test_export_propagates_deletes_and_resolutions_but_ignores_file_compaction(
    spark, store
):
    duplicate = {"event_id": make_uuid(1), "event_timestamp": at(0)}
    with store.transaction("test") as txn:
        steps.apply_readings(
            txn, readings(spark, duplicate, duplicate, {"temperature": 99.0}), Limits()
        )
    database = serving._get_session_database(spark)
    exported_snapshot = store.snapshot()
    database.export(exported_snapshot)
    compaction.compact(store, tables.SENSOR_EVENTS)
    assert (
        store.snapshot()
        .changes(tables.SENSOR_EVENTS, after=exported_snapshot.version)
        .isEmpty()
    )

    compaction.compact(store, tables.SENSOR_EVENTS, drop_copies=True)
    anomaly_id = store.read(tables.ANOMALIES).first().id
    request = {"anomaly_id": anomaly_id, "resolved_by": "ana", "requested_at": at(9)}
    anomalies.resolve(store, frame(spark, tables.RESOLUTION_REQUESTS, request))
    database.export(store.snapshot())
    assert collect_column(database.read(spark, tables.SENSOR_EVENTS), "seq") == [1, 3]
    assert collect_column(database.read(spark, tables.ANOMALIES), "resolved_by") == [
        "ana"
    ]
