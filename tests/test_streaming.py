"""The streaming gate equals the batch gate, whatever the arrival grouping, across a restart."""

import os
import tempfile
import time

from pyspark.sql import functions as F

from tests.conftest import data_root
from trialguard.operators.checks import shipments_suite
from trialguard.plans.ingest import GateRun, gate_table
from trialguard.plans.warehouse import Warehouse
from trialguard.schemas import SHIPMENTS
from trialguard.sources import tables
from trialguard.streaming.gate import GateStream


def _land_by_day(spark, shipments, folder):
    """Write one landing file per landing day, oldest first, with increasing file times."""
    days = sorted(
        r["d"] for r in shipments.select(F.to_date("landed_at").alias("d")).distinct().collect()
    )
    for i, day in enumerate(days):
        out = os.path.join(folder, f"day={day}")
        shipments.where(F.to_date("landed_at") == F.lit(day)).coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            stamp = time.time() - 10_000 + i
            os.utime(os.path.join(out, name), (stamp, stamp))
    return days


def _published(wh):
    return sorted(map(tuple, wh.read("shipments").select("shipment_id", "batch_id").collect()), key=str)


def test_stream_with_restart_equals_batch_gate(spark):
    shipments = tables.shipments(spark, os.path.join(data_root(), "sf0.001"))
    batch = GateRun(Warehouse.fresh(spark, "batch"), shipments_suite(), "shipments")
    gate_table(batch, shipments)

    root = tempfile.mkdtemp(prefix="landing-")
    first, second = os.path.join(root, "first"), os.path.join(root, "all")
    days = _land_by_day(spark, shipments, second)
    wh = Warehouse.fresh(spark, "stream")
    checkpoint = wh.path("_checkpoint")
    stream = GateStream(spark, wh, shipments_suite(), "shipments", SHIPMENTS)
    # First run sees only the first half of the landing days, then stops.
    half = days[: len(days) // 2]
    os.makedirs(first)
    for day in half:
        os.symlink(os.path.join(second, f"day={day}"), os.path.join(first, f"day={day}"))
    stream.start(os.path.join(first, "day=*"), checkpoint, files_per_trigger=8).awaitTermination()
    partial = _published(wh) if wh.exists("shipments") else []
    assert len(partial) < len(_published(batch.warehouse))
    # Restart on the full landing folder from the saved progress, then close what is open.
    for day in days[len(days) // 2:]:
        os.symlink(os.path.join(second, f"day={day}"), os.path.join(first, f"day={day}"))
    stream.run_to_end(os.path.join(first, "day=*"), checkpoint, files_per_trigger=12)
    assert _published(wh) == _published(batch.warehouse)
    quarantined = wh.read("shipments_quarantine").count()
    assert quarantined == batch.warehouse.read("shipments_quarantine").count()
