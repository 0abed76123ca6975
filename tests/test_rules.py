"""Boundary cases of the three business rules, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trialguard.operators import cold_chain, dosing, enrollment
from trialguard.schemas import SHIPMENTS

T0 = dt.datetime(2026, 3, 1, 8, 0, 0)


def _log(spec):
    """'minute:temp' pairs in input order; temp may be None or 'nan'."""
    out = []
    for minute, temp in spec:
        t = float("nan") if temp == "nan" else temp
        out.append((T0 + dt.timedelta(minutes=minute), t))
    return out


# (case, log, is_breach, duration, peak, severity, start minute, end minute)
COLD_CASES = [
    ("C1", [], False, 0.0, 0.0, "none", None, None),
    ("C2", [(0, 8.0), (30, 8.0), (60, 2.0), (90, 2.0)], False, 0.0, 0.0, "none", None, None),
    ("C3", [(0, 5.0), (15, 20.0), (30, 5.0)], False, 0.0, 0.0, "none", None, None),
    ("C4", [(0, 9.0), (29, 9.0)], False, 29.0, 0.0, "none", None, None),
    ("C5", [(0, 9.0), (30, 9.0)], True, 30.0, 1.0, "medium", 0, 30),
    ("C6", [(0, 9.0), (45, 9.0)], True, 45.0, 1.0, "high", 0, 45),
    ("C7", [(0, 9.0), (60, 9.0)], True, 60.0, 1.0, "critical", 0, 60),
    ("C8", [(0, 11.0), (30, 9.0)], True, 30.0, 3.0, "high", 0, 30),
    ("C9", [(0, 13.0), (30, 9.0)], True, 30.0, 5.0, "critical", 0, 30),
    ("C10", [(0, 9.0), (15, None), (30, 9.0)], True, 30.0, 1.0, "medium", 0, 30),
    ("C11", [(0, 9.0), (15, "nan"), (30, 9.0)], False, 0.0, 0.0, "none", None, None),
    ("C12", [(0, 9.0), (30, 0.0)], True, 30.0, 2.0, "medium", 0, 30),
    ("C13", [(0, 9.0), (30, 9.0), (45, 5.0), (60, 20.0), (90, 20.0)], True, 30.0, 1.0, "medium", 0, 30),
    ("C14", [(0, 20.0), (30, 20.0), (45, 5.0), (60, 9.0), (100, 9.0)], True, 40.0, 1.0, "medium", 60, 100),
    ("C15", [(30, 9.0), (45, 5.0), (0, 9.0)], True, 30.0, 1.0, "medium", 0, 30),
    ("C16", [(0, 9.0), (30, 9.0), (30, 5.0)], True, 30.0, 1.0, "medium", 0, 30),
    ("C17", [(0, 9.0), (30, 5.0), (30, 9.0)], False, 0.0, 0.0, "none", None, None),
    ("C18", [(0, 9.0), (30.25, 9.0)], True, 30.2, 1.0, "medium", 0, 30.25),
]


def _shipment(case, log, temp_range=(2.0, 8.0)):
    return (
        case, "TRIAL-0001", "HUB-NORDIC", "SITE-0000002", "Halcyon Courier",
        T0, T0, T0 + dt.timedelta(hours=30), log,
        list(temp_range) if temp_range is not None else None,
        "shipments-20260301", T0,
    )


def test_cold_chain_boundary_cases(spark):
    rows = [_shipment(c[0], _log(c[1])) for c in COLD_CASES]
    df = spark.createDataFrame(rows, SHIPMENTS)
    got = {r["shipment_id"]: r for r in cold_chain.apply_cold_chain(df, 30.0).collect()}
    for case, _, breach, duration, peak, severity, start, end in COLD_CASES:
        r = got[case]
        assert r["is_breach"] is breach, case
        assert r["breach_duration_minutes"] == duration, case
        assert r["max_excursion_c"] == peak, case
        assert r["severity"] == severity, case
        want_start = None if start is None else T0 + dt.timedelta(minutes=start)
        want_end = None if end is None else T0 + dt.timedelta(minutes=end)
        assert r["breach_start"] == want_start, case
        assert r["breach_end"] == want_end, case


def test_cold_chain_unusable_inputs_give_null_verdicts(spark):
    rows = [
        _shipment("null-log", None),
        _shipment("null-range", _log([(0, 9.0), (60, 9.0)]), None),
        _shipment("short-range", _log([(0, 9.0), (60, 9.0)]), (2.0,)),
    ]
    df = spark.createDataFrame(rows, SHIPMENTS)
    for r in cold_chain.apply_cold_chain(df, 30.0).collect():
        assert r["is_breach"] is None and r["severity"] is None, r["shipment_id"]


def test_cold_chain_exact_repeats_count_once(spark):
    row = _shipment("dup", _log([(0, 9.0), (60, 9.0)]))
    df = spark.createDataFrame([row, row, _shipment("other", [])], SHIPMENTS)
    assert cold_chain.cold_chain_breach(df).count() == 2


# (case, delta, flag, deviation, severity, source)
DOSE_CASES = [
    ("D1", 0, False, False, "none", "none"),
    ("D2", 3, False, False, "none", "none"),
    ("D3", -3, True, True, "medium", "flag"),
    ("D4", 4, False, True, "medium", "date_window"),
    ("D5", 5, True, True, "medium", "both"),
    ("D6", -6, False, True, "high", "date_window"),
    ("D7", 8, False, True, "high", "date_window"),
    ("D8", 9, True, True, "critical", "both"),
    ("D9", 0, None, None, "none", "none"),
    ("D10", 4, None, True, "medium", "date_window"),
]


def test_dosing_boundary_cases(spark):
    day = dt.date(2026, 2, 1)
    rows = [
        (c, "PT-SITE-0000002-0001", "TRIAL-0001", day, day + dt.timedelta(days=d), f, "dosing-20260201", T0)
        for c, d, f, *_ in DOSE_CASES
    ]
    from trialguard.schemas import DOSING_EVENTS

    df = spark.createDataFrame(rows, DOSING_EVENTS)
    got = {r["event_id"]: r for r in dosing.apply_dosing(df, 3).collect()}
    for case, delta, _, deviation, severity, source in DOSE_CASES:
        r = got[case]
        assert r["delta_days"] == float(delta), case
        assert r["is_deviation"] is deviation, case
        assert r["severity"] == severity, case
        assert r["source"] == source, case


# (case, target, actual, elapsed, left, status, pace, projected, remaining, score)
ENROLL_CASES = [
    ("E1", 100, 100, 50, 50, "COMPLETE", 0.0, 100.0, 0, 0.0),
    ("E2", 100, 120, 50, -5, "COMPLETE", 0.0, 120.0, 0, 0.0),
    ("E3", 100, 50, 50, 50, "ON_TRACK", 1.0, 100.0, 50, 0.0),
    ("E4", 100, 25, 50, 50, "AT_RISK", 0.5, 50.0, 50, 0.5),
    ("E5", 100, 80, 100, 0, "MISSED", 0.8, 80.0, 0, 0.2),
    ("E6", 100, 80, 110, -10, "MISSED", 0.7273, 80.0, 0, 0.2),
    ("E7", 100, 0, 0, 100, "AT_RISK", 0.0, 0.0, 100, 1.0),
    ("E8", 100, 10, -5, 100, "AT_RISK", 0.0, 10.0, 100, 0.9),
    ("E9", 100, 1, 32, 32, "AT_RISK", 0.0312, 2.0, 32, 0.98),
]


def test_enrollment_boundary_cases(spark):
    as_of = dt.date(2026, 6, 30)
    rows = [
        (c, "TRIAL-0001", "Chile", t, a, as_of + dt.timedelta(days=left), as_of - dt.timedelta(days=el),
         "sites-20260601", T0)
        for c, t, a, el, left, *_ in ENROLL_CASES
    ]
    from trialguard.schemas import SITES

    df = spark.createDataFrame(rows, SITES)
    got = {r["site_id"]: r for r in enrollment.apply_enrollment(df, as_of).collect()}
    for case, _, _, _, _, status, pace, projected, remaining, score in ENROLL_CASES:
        r = got[case]
        assert (r["status"], r["pace_per_day"], r["projected_final"], r["days_remaining"], r["risk_score"]) == (
            status, pace, projected, remaining, score
        ), case


def test_enrollment_zero_target(spark):
    as_of = dt.date(2026, 6, 30)
    from trialguard.schemas import SITES

    rows = [
        ("complete", "TRIAL-0001", "Chile", 0, 0, as_of, as_of, "sites-20260601", T0),
        ("divides", "TRIAL-0001", "Chile", 0, -1, as_of, as_of, "sites-20260601", T0),
    ]
    got = {r["site_id"]: r for r in enrollment.apply_enrollment(spark.createDataFrame(rows, SITES), as_of).collect()}
    assert got["complete"]["status"] == "COMPLETE"
    assert got["divides"]["status"] is None


@pytest.mark.parametrize(
    "value,digits,want",
    [(0.125, 2, 0.12), (2.675, 2, 2.67), (30.25, 1, 30.2), (0.7272727272727273, 4, 0.7273), (2.5, 0, 2.0)],
)
def test_rounding_matches_exact_binary_value(spark, value, digits, want):
    from trialguard.functions.rounding import round_half_even

    got = spark.range(1).select(round_half_even(F.lit(value), digits).alias("r")).first()["r"]
    assert got == want
