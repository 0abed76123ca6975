"""CSV extracts round-trip exactly, and typed ingest agrees with Python's own parsers."""

import datetime as dt
import json
import math
import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import data_root
from trialguard.functions.time import parse_iso_instant
from trialguard.sources import extracts, sidecars, tables


def test_extract_round_trip_is_exact(spark):
    shipments = tables.shipments(spark, os.path.join(data_root(), "odd"))
    path = os.path.join(tempfile.mkdtemp(prefix="extract-"), "out")
    extracts.write_extract(shipments, path)
    text = extracts.read_extract_text(spark, path, shipments.columns)
    typed = (
        extracts.type_shipment_lines(
            text.withColumnRenamed("landed_at", "landed_at_text"), keep=("batch_id", "landed_at_text")
        )
        .withColumn("landed_at", parse_iso_instant(F.col("landed_at_text")))
        .drop("landed_at_text")
    )
    assert typed.count() == shipments.count()
    assert typed.exceptAll(shipments).count() == 0
    assert shipments.exceptAll(typed).count() == 0


def test_large_extracts_are_read_in_small_parts(spark):
    rows = spark.range(0, 5_000, 1, 1).selectExpr("concat('S', id, '\\n\"x\", y') as shipment_id", "array(2.0D, 8.0D) as required_temp_range")
    path = os.path.join(tempfile.mkdtemp(prefix="extract-"), "out")
    extracts.write_extract(rows, path)
    back = extracts.read_extract_text(spark, path, rows.columns)
    held = [r["count"] for r in back.groupBy(F.input_file_name()).count().collect()]
    assert sum(held) == 5_000 and max(held) <= extracts.ROWS_PER_FILE
    assert back.select("shipment_id").exceptAll(rows.select("shipment_id")).isEmpty()


def _py_instant(text):
    if text is None or text == "":
        return None
    try:
        v = dt.datetime.fromisoformat(text)
    except (ValueError, TypeError):
        return None
    if v.tzinfo is None:
        return v
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _py_log(text):
    if not text:
        return None
    try:
        items = json.loads(text)
    except ValueError:
        return None
    if not isinstance(items, list):
        return None
    out = []
    for item in items:
        if not isinstance(item, dict):
            out.append(None)
            continue
        temp = item.get("temp_c")
        out.append((_py_instant(item.get("timestamp")), None if temp is None else float(temp)))
    return out


def _norm_log(log):
    if log is None:
        return None
    return [
        None if r is None else (r[0], "NaN" if r[1] is not None and math.isnan(r[1]) else r[1])
        for r in log
    ]


def test_typed_ingest_matches_python_parsers(spark):
    lines = tables.landing_shipments(spark, os.path.join(data_root(), "odd"))
    text_cols = [f.name for f in lines.schema.fields if f.name not in ("source_file", "line_no")]
    carried = lines.select("*", *[F.col(c).alias(f"raw_{c}") for c in text_cols])
    typed = extracts.type_shipment_lines(carried, keep=tuple(f"raw_{c}" for c in text_cols)).collect()
    assert len(typed) == lines.count()
    for row in typed:
        src = {c: row[f"raw_{c}"] for c in text_cols}
        for c in extracts.TIME_COLUMNS:
            assert row[c] == _py_instant(src[c]), (c, src[c])
        got = _norm_log(None if row["temperature_log"] is None else [None if r is None else (r[0], r[1]) for r in row["temperature_log"]])
        assert got == _norm_log(_py_log(src["temperature_log"])), src["temperature_log"][:80]
        for c in ("shipment_id", "trial_id", "origin_site", "destination_site", "carrier"):
            assert row[c] == (src[c] or None)


def test_label_sidecars_round_trip(spark):
    gt = tables.ground_truth(spark, os.path.join(data_root(), "sf0.01"))
    path = os.path.join(tempfile.mkdtemp(prefix="sidecar-"), "labels")
    sidecars.write_sidecars(gt, path)
    back = sidecars.read_sidecars(spark, path)
    assert back.count() == 2 * gt.count()
    defects = back.where(F.col("label") == "data_defect").where("value").count()
    assert defects == gt.where("data_defect").count()


def test_impossible_times_and_text_after_an_array_are_null(spark):
    times = ["2026-01-01T10:00:60Z", "2026-01-01T10:00:00+25:00", "2026-01-01T10:00:00.000000+05:99", "2026-01-01T10:00:00Z\n", "2026-01-01T10:00:00+05:30"]
    found = spark.createDataFrame([(n, t) for n, t in enumerate(times)], "n int, t string").select("n", parse_iso_instant(F.col("t")).alias("t"))
    assert [r.n for r in found.where("t is not null").collect()] == [4]
    texts = spark.createDataFrame([("[2.0, 8.0] x",), ("[2.0, 8.0]] ",), (" [2.0, 8.0]\n",)], "t string")
    assert [r[0] for r in texts.select(extracts.parse_range(F.col("t"))).collect()] == [None, None, [2.0, 8.0]]
    logs = spark.createDataFrame([('[{"timestamp": "2026-01-01T10:00:00Z", "temp_c": 1.0}] x',), ("[]",)], "t string")
    assert [r[0] for r in logs.select(extracts.parse_log(F.col("t"))).collect()] == [None, []]


def test_brackets_and_extra_keys_inside_a_log_keep_it(spark):
    first = '{"timestamp": "2026-01-01T10:00:00Z", "temp_c": 1.5%s}'
    right = ["[" + first % ', "tags": [1, [2]]' + "]", "[" + first % ', "note": "a ] b [ c }"' + ", " + first % "" + "]", '[{"temp_c": NaN}, {}]']
    wrong = ["[" + first % "", "[" + first % "" + "]]", first % "", "[" + first % "" + "], [" + first % "" + "]", "[" + first % "" + '] "x"', "5", "null", "[[1]]", "[", "]"]
    logs = spark.createDataFrame(list(enumerate(right + wrong)), "n int, t string").select("n", extracts.parse_log(F.col("t")).alias("log"))
    found = {r.n: r.log for r in logs.collect()}
    assert [len(found[n]) for n in range(3)] == [1, 2, 2] and found[0][0].temp_c == 1.5 and math.isnan(found[2][0].temp_c)
    assert [found[n] for n in range(3, 3 + len(wrong))] == [None] * len(wrong)
    ranges = ["[2.0, 8]", "[]", "[null, 8.0]", '["x", 8.0]', "[2.0, 8.0", "{}", "8.0", "[[2.0, 8.0]]", "[2.0], [8.0]"]
    read = spark.createDataFrame(list(enumerate(ranges)), "n int, t string").select("n", extracts.parse_range(F.col("t")).alias("r"))
    assert [r.r for r in sorted(read.collect())] == [[2.0, 8.0], []] + [None] * 7
