"""Generators keep their promises; the breach model learns a planted signal."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from tests.conftest import data_root
from trialguard.operators import risk_model
from trialguard.plans import evaluation
from trialguard.plans.warehouse import Warehouse
from trialguard.synth import generators
from trialguard.sources import extracts, tables


def test_long_logs_go_on_from_block_to_block(spark):
    lengths = spark.createDataFrame([(n,) for n in (2, 127, 128, 129, 256, 257, 20_000)], "n long")
    start, end = F.timestamp_micros(F.lit(0)), F.timestamp_micros(F.col("n") * 45 * 60_000_000)
    log = generators.temperature_log(5, F.lit(1), start, end, F.lit(2.0), F.lit(8.0), F.lit(False))
    logs = {r.n: [x["temp_c"] for x in r.log] for r in lengths.select("n", log.alias("log")).collect()}
    for n, temps in logs.items():
        assert len(temps) == n and temps == logs[20_000][:n]
        assert all(2 <= x <= 8 and abs(x - p) <= 0.61 + 0.1 * abs(5 - p) + 1e-9 for p, x in zip([5.0, *temps], temps))


def test_temperature_logs_keep_their_shape(spark):
    shipments = tables.shipments(spark, os.path.join(data_root(), "sf0.01"))
    logs = generators.synth_temperature_logs(shipments, breach_rate=0.08, seed=3)
    rows = logs.join(
        shipments.dropDuplicates(["shipment_id", "landed_at"]).select(
            "shipment_id", "landed_at", "ship_timestamp", "actual_arrival", "required_temp_range"
        ),
        ["shipment_id", "landed_at"],
    ).collect()
    injected = 0
    for r in rows:
        lo, hi = r["required_temp_range"]
        mid = (lo + hi) / 2
        transit = (r["actual_arrival"] - r["ship_timestamp"]).total_seconds() / 60
        n = max(int(transit // 45), 2)
        temps = [x["temp_c"] for x in r["log"]]
        assert len(temps) == n
        assert [x["timestamp"] for x in r["log"]] == [r["ship_timestamp"] + dt.timedelta(minutes=45 * k) for k in range(n)]
        outside = [i for i, t in enumerate(temps) if t < lo or t > hi]
        if r["inject"]:
            injected += 1
            assert outside and outside == list(range(outside[0], outside[-1] + 1))
            assert 2 <= len(outside) <= min(5, n - 1) and outside[-1] < n - 1
            for i in outside:
                dist = lo - temps[i] if temps[i] < lo else temps[i] - hi
                assert 3 - 0.01 <= dist <= 10 + 0.01
        else:
            assert not outside
        if 0 not in outside:
            assert abs(temps[0] - mid) <= 0.61 + 1e-9
        after_span = outside[-1] + 1 if outside else None
        for i in range(1, n):
            if i in outside or i == after_span:
                continue
            p = temps[i - 1]
            assert abs(temps[i] - p) <= 0.6 + 0.1 * abs(mid - p) + 0.01 + 1e-9
    share, se = injected / len(rows), math.sqrt(0.08 * 0.92 / len(rows))
    assert abs(share - 0.08) <= 4 * se


def test_dosing_events_keep_their_promises(spark):
    sites = tables.sites(spark, os.path.join(data_root(), "sf0.01"))
    n = 20_000
    doses = generators.synth_dosing_events(spark, sites, n, seed=11).cache()
    assert doses.count() == n
    assert doses.agg(F.min("event_id")).first()[0] == "EVT-0000001"
    delta = F.abs(F.datediff("actual_date", "scheduled_date"))
    assert doses.where(F.col("deviation") & ((delta < 4) | (delta > 17))).count() == 0
    assert doses.where(~F.col("deviation") & (delta > 3)).count() == 0
    assert doses.where(F.col("scheduled_date") > F.lit(dt.date(2026, 6, 30))).count() == 0
    assert doses.where(F.col("data_defect") != F.col("patient_id").isNull()).count() == 0

    def within(count, total, p):
        return abs(count / total - p) <= 4 * math.sqrt(p * (1 - p) / total)

    dev = doses.where("deviation").count()
    assert within(dev, n, 0.12)
    assert within(doses.where("data_defect").count(), n, 0.005)
    assert within(doses.where("deviation AND protocol_deviation_flag").count(), dev, 0.8)
    assert within(doses.where("NOT deviation AND protocol_deviation_flag").count(), n - dev, 0.02)
    doses.unpersist()


def test_generation_does_not_depend_on_partitioning(spark):
    sites = tables.sites(spark, os.path.join(data_root(), "sf0.001"))
    a = generators.synth_shipments(spark, sites, 300, seed=5)
    b = generators.synth_shipments(spark, sites.repartition(7), 300, seed=5).repartition(3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_breach_model_learns_a_planted_signal(spark):
    # Made-up shipments for this test: one carrier and long transits breach far more often.
    rows = spark.range(4000).select(
        F.format_string("SHP-%06d", "id").alias("shipment_id"),
        F.lit("b").alias("batch_id"),
        F.when(F.col("id") % 4 == 0, "Tundra Express Care").otherwise("Halcyon Courier").alias("carrier"),
        F.lit("HUB-NORDIC").alias("origin_site"),
        F.format_string("SITE-%03d", F.col("id") % 17).alias("destination_site"),
        F.lit(dt.datetime(2026, 1, 1)).alias("ship_timestamp"),
        (F.lit(dt.datetime(2026, 1, 1)) + F.make_interval(hours=(F.col("id") * 7919 % 96).cast("int"))).alias(
            "actual_arrival"
        ),
        F.array(F.lit(2.0), F.lit(8.0)).alias("required_temp_range"),
    )
    labels = rows.select(
        F.col("shipment_id").alias("record_id"),
        F.lit("shipment").alias("entity"),
        ((F.col("carrier") == "Tundra Express Care") | (F.col("actual_arrival") > F.lit(dt.datetime(2026, 1, 4)))).alias(
            "anomaly"
        ),
        F.lit(False).alias("data_defect"),
    )
    data = risk_model.labelled(rows, labels)
    train, test = risk_model.holdout(data)
    scored = risk_model.score(risk_model.train(train), test)
    assert risk_model.held_out_auc(scored) > 0.9


def test_generated_extracts_are_read_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(extracts, "ROWS_PER_FILE", 20)
    countries = spark.createDataFrame([("DE",), ("JP",)], "country string")
    wh = Warehouse.fresh(spark, "small_parts")
    paths = evaluation.generate_dataset(spark, wh, evaluation.DatasetSize(10, 300, 20), countries)
    landed = evaluation.ingest_extracts(spark, paths)["shipments"]
    held = [r["count"] for r in landed.groupBy(F.input_file_name()).count().collect()]
    assert sum(held) >= 300 and max(held) <= 20
