"""Exposed doses, enrollment history and held-out breach rates, against plain versions on made-up rows."""

import datetime as dt
import random

from trialguard.operators.exposure import breach_exposed_doses
from trialguard.operators.history import enrollment_history
from trialguard.operators.risk_model import held_out_rates
from trialguard.schemas import ASSESSED_SHIPMENTS, SITES

DAY = dt.datetime(2026, 3, 1)


def test_exposed_doses_equal_brute_force_with_a_hot_site_and_ties(spark):
    draw = random.Random(1)
    places = [("SITE-1", "T1")] * 6 + [("SITE-1", "T2"), ("SITE-2", "T1"), (None, "T1")]
    ships = []
    for n in range(400):
        site, trial = draw.choice(places)
        arrival = DAY + dt.timedelta(hours=12 * draw.randint(0, 60))  # many arrive at once, some at midnight
        ships.append((f"SHP-{n:03}", site, trial, arrival, draw.choice([True, False, None]), draw.choice("ab")))
    doses = [(f"E{n}", draw.choice([" pt-site-1-7", "PT-SITE-2-1", "PT-SITE-1-22", "PT-9", None]), draw.choice(["T1", "T2", None]), draw.choice([None, *[(DAY + dt.timedelta(days=d)).date() for d in range(-1, 33)]])) for n in range(600)]
    found = breach_exposed_doses(
        spark.createDataFrame(ships, "shipment_id string, destination_site string, trial_id string, actual_arrival timestamp, is_breach boolean, severity string"),
        spark.createDataFrame(doses, "event_id string, patient_id string, trial_id string, actual_date date"),
    )
    site_of = {" pt-site-1-7": "SITE-1", "PT-SITE-2-1": "SITE-2", "PT-SITE-1-22": "SITE-1"}
    expected = []
    for event, patient, trial, date in doses:
        if date is None or patient not in site_of:
            continue
        before = [s for s in ships if s[1:3] == (site_of[patient], trial) and s[3] < dt.datetime.combine(date, dt.time())]
        supply = max(before, key=lambda s: (s[3], s[0]), default=None)
        if supply and supply[4]:
            expected.append((event, patient, date, supply[0], supply[3], supply[5]))
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 30


def test_enrollment_history_adds_up(spark):
    site = lambda name, count, day, batch, hour=0: (name, "T", "Spain", 50, count, None, None, batch, DAY + dt.timedelta(days=day, hours=hour))
    rows = [site("S1", 5, 0, "a"), site("S1", 12, 7, "b"), site("S1", None, 14, "c"), site("S1", 10, 21, "d"), site("S1", 11, 21, "e", 5), site("S2", 3, 7, "b"), site(None, 3, 7, "b")]
    found = {(r.site_id, r.batch_id): tuple(r)[4:] for r in enrollment_history(spark.createDataFrame(rows, SITES)).collect()}
    assert found == {
        ("S1", "a"): (None,) * 4, ("S1", "b"): (7, 7, 1.0, None), ("S1", "d"): (-2, 14, -2 / 14, -2 / 14 - 1.0),
        ("S1", "e"): (1, 0, None, None), ("S2", "b"): (None,) * 4,
    }


def test_predicted_rates_match_later_findings(spark):
    draw, rows, split = random.Random(2), [], dt.datetime(2025, 10, 1)
    chance = {"Halcyon Courier": 0.3, "Tundra Express Care": 0.05, " tundra express care": 0.05, None: 0.1}
    for n in range(6000):
        carrier, left = draw.choice(list(chance)), dt.datetime(2025, 1, 1) + dt.timedelta(hours=draw.randint(0, 8700))
        hours = draw.choice([30, 48, 80, 100])
        broken = draw.random() < chance[carrier] + 0.2 * (hours == 100)
        rows.append((f"S{n}", draw.choice(["HUB-A", None]), "SITE-1", carrier, left if n % 50 else None, left + dt.timedelta(hours=hours), [2.0, 8.0], broken if n % 37 else None))
    table = spark.createDataFrame(rows, ASSESSED_SHIPMENTS)
    found = held_out_rates(table, split).collect()
    later = [r for r in rows if r[4] and r[4] >= split and r[7] is not None]
    for feature in ("carrier", "lane", "profile", "transit_band"):
        assert sum(r.shipments for r in found if r.feature == feature) == len(later)
    assert {r.value for r in found if r.feature == "transit_band"} == {"<48", "48-72", "72-96", ">=96"}
    assert {r.value for r in found if r.feature == "lane"} == {"HUB-A>SITE-1", None}
    for r in found:
        p = r.predicted_rate
        assert r.labelled_rate == r.breaches / r.shipments and abs(p - r.labelled_rate) <= 0.03 + 4 * (p * (1 - p) / r.shipments) ** 0.5
    # later findings never inform the model
    turned = spark.createDataFrame([(*r[:7], not r[7] if r in later else r[7]) for r in rows[:1500]], ASSESSED_SHIPMENTS)
    same = spark.createDataFrame(rows[:1500], ASSESSED_SHIPMENTS)
    rates = lambda t: sorted((r.feature, str(r.value), round(r.predicted_rate, 9)) for r in held_out_rates(t, split).collect())
    assert rates(turned) == rates(same)
