"""Rows leave quarantine once repaired, whole and once, also after a stop."""

import pytest

from tests.test_gate import T0, ship
from trialguard.config import APPROVED_CARRIERS
from trialguard.operators.checks import shipments_suite
from trialguard.plans import release
from trialguard.plans.ingest import GateRun, gate_table
from trialguard.plans.warehouse import Warehouse
from trialguard.schemas import SHIPMENTS

ONE, TWO = "shipments-20260301", "shipments-20260302"


def _rows():
    odd_log = [(T0, None), (None, 5.0), None]
    return [
        ship("SHP-1", ONE),
        ship("SHP-2", ONE, carrier=" halcyon COURIER "),
        ship("SHP-3", ONE, log=odd_log), ship("SHP-3", ONE, log=odd_log),  # equal rows
        ship("SHP-4", ONE), ship("SHP-4", ONE, minute=3),  # landed at different times
        ship("SHP-5", ONE), ship("SHP-5", ONE, carrier="Halcyon courier"),  # equal once repaired
        ship("SHP-6", ONE, carrier="halcyon courier", arrive_hours=0),
        ship(None, ONE, carrier="halcyon courier"),
        ship("SHP-7", TWO, carrier="halcyon courier"),  # its batch then leaves quarantine as a whole
    ]


def _state(run):
    rows = lambda table: sorted((str(r.shipment_id), r.batch_id, r.carrier) for r in run.warehouse.read(run.tables[table]).collect())
    return rows("published"), rows("quarantine")


def _gated(spark):
    run = GateRun(Warehouse.fresh(spark, "release"), shipments_suite(), "shipments")
    gate_table(run, spark.createDataFrame(_rows(), SHIPMENTS))
    return run


def test_repaired_rows_are_published_once(spark):
    run = _gated(spark)
    _, before = _state(run)
    released = release.release_repaired(run, APPROVED_CARRIERS).collect()
    assert sorted(r.shipment_id for r in released) == ["SHP-2", "SHP-3", "SHP-5", "SHP-7"]
    assert {r.carrier for r in released} == {"Halcyon Courier"}
    published, quarantined = _state(run)
    assert [p[0] for p in published] == ["SHP-1", "SHP-2", "SHP-3", "SHP-5", "SHP-7"]
    assert quarantined == [r for r in before if r[0] in ("None", "SHP-4", "SHP-6")]
    log = {r.batch_id: (r.published_count, r.quarantined_count) for r in run.warehouse.read(run.tables["log"]).collect()}
    assert log == {ONE: (4, 4), TWO: (1, 0)}
    assert release.release_repaired(run, APPROVED_CARRIERS).collect() == [] and _state(run) == (published, quarantined)


@pytest.mark.parametrize("stop_at", ["shipments_gate_log", "shipments_quarantine"])
def test_a_stop_between_the_writes_loses_and_doubles_nothing(spark, monkeypatch, stop_at):
    whole, stopped = _gated(spark), _gated(spark)
    release.release_repaired(whole, APPROVED_CARRIERS)
    write = Warehouse.write_batches

    def failing(self, df, table, **kwargs):
        if table == stop_at:
            raise RuntimeError("stopped")
        return write(self, df, table, **kwargs)

    monkeypatch.setattr(Warehouse, "write_batches", failing)
    with pytest.raises(RuntimeError):
        release.release_repaired(stopped, APPROVED_CARRIERS)
    monkeypatch.undo()
    assert len(release.release_repaired(stopped, APPROVED_CARRIERS).collect()) == 4
    assert _state(stopped) == _state(whole)
