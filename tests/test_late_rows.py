"""No landed row or alert is lost: late rows, stops before alerts, missing batch ids, failures."""

import pytest

from tests.test_gate import batches, ship
from trialguard.config import RuleConfig
from trialguard.operators.checks import shipments_suite
from trialguard.plans.daily import run_daily
from trialguard.plans.ingest import GateRun, gate_table
from trialguard.plans.warehouse import Warehouse
from trialguard.schemas import SHIPMENTS
from trialguard.streaming.gate import GateStream


def _ids(wh, table="shipments"):
    return sorted((r["shipment_id"], r["batch_id"]) for r in wh.read(table).collect())


def test_nothing_published_is_withdrawn_in_any_order(spark):
    batch, other = "shipments-20260301", "shipments-20260302"
    rows = [ship("SHP-1", batch), ship("SHP-2", batch), ship("SHP-1", batch, minute=6), ship("SHP-3", batch), ship("SHP-4", other)]
    announced = spark.createDataFrame([(batch, 4), (other, 1), ("shipments-20260303", 2)], "batch_id string, rows long")
    for order in ([0, 4, 1, 2, 3], [3, 2, 4, 1, 0], [2, 1, 0, 3, 4]):
        wh, seen, alerted = Warehouse.fresh(spark, "order"), set(), []
        stream = GateStream(spark, wh, shipments_suite(), "shipments", SHIPMENTS, announced, lambda _, ids: alerted.extend(ids))
        for epoch, n in enumerate(order):
            stream.process(spark.createDataFrame([rows[n]], SHIPMENTS), epoch)
            now = set(_ids(wh)) if wh.exists("shipments") else set()
            assert seen <= now
            seen = now
        assert seen == {("SHP-2", batch), ("SHP-3", batch), ("SHP-4", other)} and sorted(alerted) == [batch, other]


def test_open_batches_wait_and_alerts_survive_a_stop(spark):
    wh, alerted, stops = Warehouse.fresh(spark, "late"), [], [True]

    def alert(warehouse, batch_ids):
        if stops and stops.pop():
            raise RuntimeError("stopped before the alerts")
        alerted.append(batch_ids)

    stream = GateStream(spark, wh, shipments_suite(), "shipments", SHIPMENTS, on_published=alert)
    stream.process(spark.createDataFrame([ship("SHP-1", "shipments-20260301"), ship("SHP-2", "shipments-20260310")], SHIPMENTS), 0)
    late = [ship("SHP-3", "shipments-20260301", minute=5), ship("SHP-1", "shipments-20260301", minute=6)]
    stream.process(spark.createDataFrame(late, SHIPMENTS), 1)
    assert not wh.exists("shipments")  # no count was announced, so more rows may come
    with pytest.raises(RuntimeError):
        stream.flush()
    stream.flush()
    published = [("SHP-2", "shipments-20260310"), ("SHP-3", "shipments-20260301")]
    assert _ids(wh) == published and alerted == [["shipments-20260301", "shipments-20260310"]]
    assert _ids(wh, "shipments_quarantine") == [("SHP-1", "shipments-20260301")] * 2
    # rows after the end are kept apart and change nothing
    stream.process(spark.createDataFrame([ship("SHP-3", "shipments-20260301", minute=9)], SHIPMENTS), 2)
    stream.flush()
    assert _ids(wh) == published and len(alerted) == 1
    assert [(r.shipment_id, r.batch_id) for r in stream.late_rows().collect()] == [("SHP-3", "shipments-20260301")]


def test_rows_without_batch_id_are_gated(spark):
    one, other, bad = ship("SHP-1", "b-01"), ship("SHP-2", "b-01"), ship("SHP-3", "b-01", carrier="?")
    rows = [(*one[:-2], None, one[-1]), (*other[:-2], "", other[-1]), (*bad[:-2], "", bad[-1])]
    run = GateRun(Warehouse.fresh(spark, "unnamed"), shipments_suite(), "shipments")
    gate_table(run, spark.createDataFrame(rows, SHIPMENTS))
    assert _ids(run.warehouse) == [("SHP-1", ""), ("SHP-2", "")]
    assert _ids(run.warehouse, "shipments_quarantine") == [("SHP-3", "")]


def test_failed_tables_are_named_and_others_go_on(spark):
    wh = Warehouse.fresh(spark, "failing")
    with pytest.raises(ExceptionGroup, match="sites, dosing_events"):
        run_daily(spark, {"shipments": batches(spark)}, wh, RuleConfig())
    assert wh.read("shipments").count() == 3
