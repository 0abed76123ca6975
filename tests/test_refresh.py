"""Gold rows follow what was published, and nothing else is recomputed."""

import datetime as dt
import os
from urllib.parse import urlparse

from pyspark.sql import functions as F

from tests.test_gate import batches, ship
from trialguard.config import RuleConfig
from trialguard.operators.checks import shipments_suite
from trialguard.plans import gold, refresh
from trialguard.plans.ingest import GateRun, gate_table
from trialguard.plans.warehouse import Warehouse
from trialguard.schemas import SHIPMENTS

RULES = RuleConfig()


def _gold(wh):
    return sorted(map(tuple, wh.read(gold.COLD_CHAIN).select("batch_id", "shipment_id", "is_breach").collect()))


def _files(wh, batch):
    folder = os.path.join(urlparse(wh.path(gold.COLD_CHAIN)).path, f"batch_id={batch}")
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_only_new_publications_are_recomputed(spark):
    wh = Warehouse.fresh(spark, "refresh")
    run = GateRun(wh, shipments_suite(), "shipments")
    first, second, third = (f"shipments-2026030{n}" for n in (1, 2, 3))
    gate_table(run, batches(spark), [first])
    assert refresh.refresh_published(wh, "shipments", RULES) == [first]
    assert refresh.refresh_published(wh, "shipments", RULES) == []
    kept = _files(wh, first)
    gate_table(run, batches(spark))
    assert sorted(refresh.refresh_published(wh, "shipments", RULES, on=dt.date(2026, 3, 9))) == [second, third]
    assert _files(wh, first) == kept and kept
    log = {r.batch_id: r for r in refresh.refresh_log(wh).collect()}
    assert set(log) == {first, second}  # the third has no valid row
    assert (log[first].refresh_date, log[first].gold_rows, log[second].refresh_date) == (dt.date(2026, 3, 2), 2, dt.date(2026, 3, 9))
    assert [b for b, _, _ in _gold(wh)] == [first, first, second]

    # published again with one row less, then with none
    fewer = spark.createDataFrame([ship("SHP-2", first, minute=1)], SHIPMENTS)
    gate_table(run, fewer, resume=False)
    assert refresh.refresh_published(wh, "shipments", RULES) == [first]
    assert [s for b, s, _ in _gold(wh) if b == first] == ["SHP-2"]
    gate_table(run, fewer.withColumn("carrier", F.lit("?")), resume=False)
    assert refresh.refresh_published(wh, "shipments", RULES) == [first]
    assert [b for b, _, _ in _gold(wh)] == [second] and [r.batch_id for r in refresh.refresh_log(wh).collect()] == [second]


def test_several_goes_equal_one(spark):
    found = []
    for goes in (1, 3):
        wh = Warehouse.fresh(spark, "goes")
        refresh.gate_and_refresh(wh, "shipments", batches(spark), RULES, goes)
        found.append((_gold(wh), sorted(map(tuple, refresh.refresh_log(wh).collect()))))
    assert found[0] == found[1]
