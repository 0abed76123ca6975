"""Global positions from range-partitioned sorts equal a plain sort, even with one hot key."""

from pyspark.sql import functions as F

from trialguard.functions.rows import ordered_position


def test_positions_follow_the_total_order_with_a_hot_key(spark):
    # One key holds a third of the rows; some sort keys are null.
    rows = []
    for i in range(300):
        key = "HOT" if i % 3 == 0 else f"K{i % 17:02d}"
        day = None if i % 29 == 0 else i % 11
        rows.append((key if i % 41 else None, day, i))
    df = spark.createDataFrame(rows, "key string, day int, id int")
    got = ordered_position(df, ["key", "day", "id"], "pos", partitions=7)
    by_id = {r["id"]: r["pos"] for r in got.collect()}
    expected = sorted(
        rows,
        key=lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0, r[2]),
    )
    assert [by_id[r[2]] for r in expected] == list(range(len(rows)))


def test_positions_of_an_empty_frame(spark):
    df = spark.createDataFrame([], "key string, id int")
    assert ordered_position(df, ["key", "id"], "pos").where(F.col("pos").isNotNull()).count() == 0


def test_positions_are_a_count_over_many_rows_and_partitions(spark):
    # one key holds a third of the rows
    df = spark.range(400_000, numPartitions=16).select(F.expr("if(id % 3 = 0, 0, id % 30000)").alias("key"), F.xxhash64("id").alias("id"))
    got = ordered_position(df, ["key", "id"], "pos", partitions=23)
    assert got.agg(F.countDistinct("pos"), F.min("pos"), F.max("pos")).first() == (400_000, 0, 399_999)
