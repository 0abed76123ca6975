"""Row fingerprints tell rows apart that differ only in where values are missing."""

from trialguard.functions.rows import FINGERPRINT, with_fingerprint


def test_nulls_and_empty_arrays_count(spark):
    rows = [
        ("a", None, None), (None, "a", None), ("a", None, []), ("a", None, [None]), ("a", None, [(None, 1.0)]),
        ("a", None, [(1, None)]), ("a", None, [(None, 1.0), None]), ("a", None, [None, (None, 1.0)]), ("a", None, None),
    ]
    df = spark.createDataFrame(rows, "x string, y string, log array<struct<t: long, v: double>>")
    assert with_fingerprint(df).select(FINGERPRINT).distinct().count() == len(rows) - 1
