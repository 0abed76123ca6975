"""Doses given from a delivery that had broken the cold chain.

A dose's supply is the last delivery to its site and trial that had arrived when its day began. Doses ask
only about the beginnings of days, so deliveries are first reduced to the last one of each site, trial
and day; this combines before the shuffle. The history that a window then walks through has at most two
rows a day for each site and trial, however many shipments or doses a busy site has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialguard.functions.keys import patient_site
from trialguard.functions.time import utc_date

PLACE = ["site", "trial_id"]


def last_before_day(deliveries: DataFrame, days: DataFrame, keys: list[str], arrival: str, tie: str) -> DataFrame:
    """For each different row of `days` (keys and `day`), the last delivery that arrived before it.

    Returns the keys, `day` and `supply`, a struct of the delivery's columns; null if there was none. Of
    deliveries that arrived at once the one with the largest `tie` counts. Keys compare exactly and rows
    with a null key match nothing.
    """
    columns = [c for c in deliveries.columns if c not in keys]
    per_day = deliveries.groupBy(*keys, F.date_add(utc_date(F.col(arrival)), 1).alias("day")).agg(
        F.max_by(F.struct(*columns), F.struct(arrival, tie)).alias("supply")
    )
    asked = days.select(*keys, "day").distinct().withColumn("asked", F.lit(True))
    history = per_day.join(asked, [*keys, "day"], "full")
    so_far = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return history.withColumn("supply", F.last("supply", ignorenulls=True).over(so_far)).where("asked").drop("asked")


def breach_exposed_doses(shipments: DataFrame, doses: DataFrame) -> DataFrame:
    """Doses whose supply was a breach, with the delivery and its severity.

    `shipments` holds one judged row per delivery, `doses` one row per event. Doses whose patient id
    names no site, or that have no date, are left out.
    """
    placed = doses.withColumn("site", patient_site(F.col("patient_id"))).withColumn("day", F.col("actual_date")).where(
        "site is not null and trial_id is not null and day is not null"
    )
    arrived = shipments.where("actual_arrival is not null").select(
        F.col("destination_site").alias("site"), "trial_id", "shipment_id", "actual_arrival", "is_breach", "severity"
    )
    supplies = last_before_day(arrived, placed, PLACE, "actual_arrival", "shipment_id").where("supply.is_breach")
    return placed.join(supplies, [*PLACE, "day"]).select(
        "event_id", "patient_id", "actual_date", "supply.shipment_id", "supply.actual_arrival", "supply.severity"
    )
