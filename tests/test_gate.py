"""The gate's row attribution and the write-audit-publish laws, on small rows built here."""

import datetime as dt
import os
from urllib.parse import urlparse

from pyspark.sql import functions as F

from trialguard.operators import checks, gate
from trialguard.plans.ingest import GateRun, gate_table, stage
from trialguard.plans.warehouse import Warehouse
from trialguard.schemas import SHIPMENTS

T0 = dt.datetime(2026, 3, 1, 8, 0, 0)
OK_LOG = [(T0, 5.0), (T0 + dt.timedelta(minutes=45), 18.0)]


def ship(sid, batch, carrier="Halcyon Courier", log=OK_LOG, arrive_hours=30, minute=0):
    landed = T0 + dt.timedelta(days=int(batch[-2:]), minutes=minute)
    return (
        sid, "TRIAL-0001", "HUB-NORDIC", "SITE-0000002", carrier,
        T0, T0, T0 + dt.timedelta(hours=arrive_hours), log, [2.0, 8.0], batch, landed,
    )


def batches(spark):
    rows = [
        # clean batch
        ship("SHP-1", "shipments-20260301"),
        ship("SHP-2", "shipments-20260301", minute=1),
        # mixed batch: a repeated id, an unknown carrier, an implausible reading, a null id
        ship("SHP-3", "shipments-20260302"),
        ship("SHP-4", "shipments-20260302", minute=1),
        ship("SHP-4", "shipments-20260302", minute=2),
        ship("SHP-5", "shipments-20260302", carrier=" halcyon courier", minute=3),
        ship("SHP-6", "shipments-20260302", log=[(T0, 50.01)], minute=4),
        ship(None, "shipments-20260302", carrier=None, minute=5),
        # batch without a valid row
        ship("SHP-7", "shipments-20260303", arrive_hours=0),
    ]
    return spark.createDataFrame(rows, SHIPMENTS)


def test_reasons_attach_to_ids_and_null_ids(spark):
    suite = checks.shipments_suite()
    got = {(r["shipment_id"], r["batch_id"]): r for r in gate.annotate(batches(spark), suite).collect()}
    assert got[("SHP-1", "shipments-20260301")]["is_valid"]
    assert got[("SHP-3", "shipments-20260302")]["is_valid"]
    assert got[("SHP-4", "shipments-20260302")]["failure_reason"] == "expect_column_values_to_be_unique(shipment_id)"
    assert got[("SHP-5", "shipments-20260302")]["failure_reason"] == "expect_column_values_to_be_in_set(carrier)"
    assert got[("SHP-6", "shipments-20260302")]["failure_reason"] == (
        "expect_column_values_to_be_in_set(has_implausible_reading)"
    )
    assert got[(None, "shipments-20260302")]["failure_reason"] == "shipment_id is null"
    assert got[("SHP-7", "shipments-20260303")]["failure_reason"] == "expect_column_pair_values_a_to_be_greater_than_b"


def test_valid_and_invalid_partition_the_input(spark):
    df = batches(spark)
    annotated = gate.annotate(df, checks.shipments_suite())
    assert annotated.count() == df.count()
    assert annotated.where(F.col("is_valid") & F.col("failure_reason").isNotNull()).count() == 0
    assert annotated.where(~F.col("is_valid") & F.col("failure_reason").isNull()).count() == 0


def _run(spark, name):
    return GateRun(Warehouse.fresh(spark, name), checks.shipments_suite(), "shipments")


def _snapshot(run):
    wh = run.warehouse
    pub = sorted(map(tuple, wh.read("shipments").select("shipment_id", "batch_id").collect()), key=str)
    qua = sorted(map(tuple, wh.read("shipments_quarantine").select("shipment_id", "batch_id").collect()), key=str)
    return pub, qua


def test_publish_paths_and_counts(spark):
    run = _run(spark, "paths")
    log = {r["batch_id"]: r for r in gate_table(run, batches(spark)).collect()}
    assert (log["shipments-20260301"]["published_count"], log["shipments-20260301"]["quarantined_count"]) == (2, 0)
    assert log["shipments-20260301"]["fast_forwarded"]
    assert (log["shipments-20260302"]["published_count"], log["shipments-20260302"]["quarantined_count"]) == (1, 5)
    assert not log["shipments-20260302"]["fast_forwarded"]
    assert (log["shipments-20260303"]["published_count"], log["shipments-20260303"]["quarantined_count"]) == (0, 1)
    pub, qua = _snapshot(run)
    assert pub == sorted([("SHP-1", "shipments-20260301"), ("SHP-2", "shipments-20260301"),
                          ("SHP-3", "shipments-20260302")], key=str)
    assert len(qua) == 6
    origin = run.warehouse.read("shipments_quarantine").where(
        F.col("_quarantined_from_branch") != F.col("batch_id")
    )
    assert origin.count() == 0


def test_rerun_replaces_and_never_duplicates(spark):
    run = _run(spark, "rerun")
    gate_table(run, batches(spark))
    first = _snapshot(run)
    gate_table(run, batches(spark), resume=False)
    assert _snapshot(run) == first


def test_stop_and_restart_equals_one_run(spark):
    whole = _run(spark, "whole")
    gate_table(whole, batches(spark))
    stopped = _run(spark, "stopped")
    df = batches(spark)
    # Gate the first batch only, then stop while the second is half done: it is staged and a
    # stray part of it reached the published table, but its log row was never written.
    gate_table(stopped, df, batch_ids=["shipments-20260301"])
    stage(stopped, df, ["shipments-20260302"])
    stray = df.where(F.col("batch_id") == "shipments-20260302").limit(2)
    stopped.warehouse.write_batches(stray, "shipments")
    gate_table(stopped, df, batches_per_commit=1)
    assert _snapshot(stopped) == _snapshot(whole)


def test_empty_batch_publishes_nothing(spark):
    run = _run(spark, "empty")
    assert gate_table(run, batches(spark).limit(0)) is None
    assert run.warehouse.read("shipments").count() == 0


def test_sort_merge_path_equals_broadcast_path(spark, monkeypatch):
    from trialguard.plans import ingest

    def published_and_quarantined(run):
        wh = run.warehouse
        pub = sorted(map(tuple, wh.read("shipments").collect()), key=str)
        qua = sorted(map(tuple, wh.read("shipments_quarantine").collect()), key=str)
        return pub, qua

    broadcast_run = _run(spark, "broadcast")
    gate_table(broadcast_run, batches(spark))
    # Above the key bound, and with automatic broadcasts off, failing ids join by sort-merge.
    monkeypatch.setattr(ingest, "BROADCAST_MAX_KEYS", -1)
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        merge_run = _run(spark, "merge")
        gate_table(merge_run, batches(spark))
        merged = published_and_quarantined(merge_run)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert merged == published_and_quarantined(broadcast_run)
    assert len(merged[0]) > 0 and len(merged[1]) > 0


def test_corrected_batch_leaves_only_its_new_rows(spark):
    run = _run(spark, "corrected")
    batch = "shipments-20260301"
    published = lambda: sorted(r.shipment_id for r in run.warehouse.read("shipments").collect())
    quarantined = lambda: sorted(r.shipment_id for r in run.warehouse.read("shipments_quarantine").collect())
    bad, good = ship("SHP-1", batch, carrier="unknown"), ship("SHP-1", batch)
    other = ship("SHP-2", batch, minute=1)
    for rows, valid, invalid in (([bad, other], ["SHP-2"], ["SHP-1"]), ([good, other], ["SHP-1", "SHP-2"], []), ([bad], [], ["SHP-1"])):
        log = gate_table(run, spark.createDataFrame(rows, SHIPMENTS), resume=False).collect()
        assert (published(), quarantined()) == (valid, invalid)
        assert [r.total_rows for r in log] == [len(rows)]


def test_stop_while_creating_a_table_is_mended(spark):
    run = _run(spark, "half-made")
    batches(spark).limit(0).write.parquet(run.warehouse.path("shipments"))  # without the schema file, which comes last
    gate_table(run, batches(spark))
    assert run.warehouse.read("shipments").count() == 3


def test_tables_hold_landed_rows_only(spark):
    run = _run(spark, "files")
    gate_table(run, batches(spark))
    stored = lambda table: spark.read.parquet(run.warehouse.path(table))  # past the warehouse's own reader
    assert stored("shipments").count() == 3 and stored("shipments").where("shipment_id is null").count() == 0
    assert stored("shipments_quarantine").count() == 6
    folders = lambda table: sorted(f for f in os.listdir(urlparse(run.warehouse.path(table)).path) if "=" in f)
    assert folders("shipments") == ["batch_id=shipments-20260301", "batch_id=shipments-20260302"]
    assert folders("shipments_quarantine") == ["batch_id=shipments-20260302", "batch_id=shipments-20260303"]
    # a batch that turns out invalid as a whole loses its published rows, and no others
    bad = batches(spark).where("batch_id = 'shipments-20260301'").withColumn("carrier", F.lit("unknown"))
    gate_table(run, bad, resume=False)
    assert [r.shipment_id for r in stored("shipments").collect()] == ["SHP-3"] and stored("shipments_quarantine").count() == 8
