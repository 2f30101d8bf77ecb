"""End-to-end tests of the store lifecycle through the CLI."""

import pytest

from harborspark import tables
from harborspark.cli import main
from harborspark.plans.index import discover_plans
from harborspark.sources.store import Store
from tests.support import at, collect_column, frame, messages, make_payload


def test_plans_are_listed_with_descriptions(capsys):
    main(["plans"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_plans().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_run_writes_output_and_refuses_to_overwrite(spark, sample_data, tmp_path):
    command = ["run", "port_kpis", sample_data, "--output", str(tmp_path / "kpis")]
    main(command)
    assert spark.read.parquet(str(tmp_path / "kpis")).count() == 1
    with pytest.raises(Exception, match="already exists"):
        main(command)


def test_serve_register_release_sweep_and_query(spark, tmp_path, capsys):
    root, input_dir, vessels_dir = (
        str(tmp_path / name) for name in ("store", "inbox", "vessels")
    )
    high_temp_payload = make_payload(temperature=40, container_id="C", vessel_id="NEW")
    messages(spark, make_payload(), high_temp_payload).write.parquet(input_dir)
    registration = {"line_no": 1, "vessel_id": "NEW", "vessel_name": "Newcomer"}
    frame(spark, tables.VESSEL_REGISTRATIONS, registration).write.parquet(vessels_dir)

    main(["serve", root, "--folder", input_dir, "--once", "--at", at(2).isoformat()])
    main(["init", root, "--vessels", vessels_dir])
    main(["release", root, "--max-temperature", "30"])
    main(["sweep", root, "--at", at(10).isoformat()])
    main(["compact", root, "sensor_events"])
    main(
        [
            "sql",
            root,
            "SELECT vessel_name, flagged_containers AS n FROM v_vessel_status",
        ]
    )

    assert "|Newcomer   |1  |" in capsys.readouterr().out
    main(["history", root, "C"])
    assert "|40.00 " in capsys.readouterr().out
    store = Store(spark, root)
    assert len(store.read(tables.SENSOR_EVENTS).inputFiles()) == 1
    anomaly_types = collect_column(
        store.read(tables.ANOMALIES), "anomaly_type", "detected_at"
    )
    assert anomaly_types == ["HIGH_TEMPERATURE", "SENSOR_OFFLINE"]


def test_scheduled_run_detects_offline_sensor_and_compacts_small_files(spark, tmp_path):
    root = str(tmp_path / "store")
    input_dir = tmp_path / "inbox"
    messages_df = messages(spark, make_payload(), make_payload())
    command = ["serve", root, "--folder", str(input_dir)]
    for seq in (1, 2):
        messages_df.where(messages_df.seq == seq).write.parquet(
            str(input_dir / str(seq))
        )
        main([*command, "--once", "--at", at(seq).isoformat()])
    store = Store(spark, root)
    assert store.read(tables.ANOMALIES).isEmpty()

    main([*command, "--once"])
    assert collect_column(store.read(tables.ANOMALIES), "detected_at") == [at(6)]
    assert collect_column(store.read(tables.SENSOR_EVENTS), "seq") == [1, 2]
    for table in (tables.SENSOR_EVENTS, tables.SENSORS, tables.BRONZE):
        assert len(store.snapshot().folders(table)) == 1
