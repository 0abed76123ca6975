"""A way out of quarantine: repairing shipments whose only faults were repeated rows or the spelling of
their carrier, and publishing those that then pass.

The gate judges an id as a whole, so a quarantined id of a batch has no published rows, and all its
quarantined rows leave together or stay. The move takes three writes: released rows join the published
ones, the gate log gets the new counts, and at last the rows leave quarantine. Each write replaces whole
batches and gives the same result when repeated. As the quarantined rows go last, a move that stopped
anywhere is found again and finished by the next call, without a row lost or doubled.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialguard.functions.keys import normalise_key
from trialguard.operators import gate
from trialguard.plans.ingest import GateRun
from trialguard.plans.warehouse import BATCH, checkpoint_root


def repaired_carrier(carrier: Column, approved: Sequence[str]) -> Column:
    """The approved name that differs only in case or outer spaces, else the carrier as it is."""
    names = F.create_map(*(F.lit(x) for name in approved for x in (name.upper(), name)))
    return F.coalesce(F.try_element_at(names, normalise_key(carrier)), carrier)


def repaired(quarantined: DataFrame, approved: Sequence[str]) -> DataFrame:
    """Quarantined rows with approved carriers, equal rows of a batch as one.

    Nulls equal each other, and so do NaNs, also within arrays.
    """
    return quarantined.withColumn("carrier", repaired_carrier(F.col("carrier"), approved)).distinct()


def release_repaired(run: GateRun, approved: Sequence[str]) -> DataFrame:
    """Publish the quarantined rows that pass the gate once repaired; returns them."""
    wh, ident = run.warehouse, run.suite.id_column
    columns = wh.schema(run.tables["published"]).fieldNames()
    if not wh.exists(run.tables["quarantine"]):
        return wh.read(run.tables["published"]).limit(0)
    fixed = repaired(wh.read(run.tables["quarantine"]).select(*columns), approved)
    checkpoint_root(wh.spark)
    released = gate.annotate(fixed, run.suite).where("is_valid").select(*columns).checkpoint()
    batch_ids = [r[BATCH] for r in released.select(BATCH).distinct().collect()]
    if batch_ids:
        keys = released.select(BATCH, ident)
        # An unfinished earlier move may have published these rows already.
        others = wh.read(run.tables["published"], batch_ids).join(keys, [BATCH, ident], "left_anti").select(*columns)
        wh.write_batches(others.unionByName(released), run.tables["published"])
        held = wh.read(run.tables["quarantine"], batch_ids)
        staying = held.join(keys, [BATCH, ident], "left_anti").select(*held.columns)
        _log_counts(run, batch_ids, staying)
        wh.write_batches(staying, run.tables["quarantine"], batch_ids=batch_ids)
    return released


def _log_counts(run: GateRun, batch_ids: list[str], staying: DataFrame) -> None:
    """Bring the batches' gate log up to date, as a new publication."""
    wh = run.warehouse
    counted = lambda rows, name: rows.groupBy(BATCH).agg(F.count(F.lit(1)).alias(name))
    log = wh.read(run.tables["log"], batch_ids)
    fresh = (
        log.drop("published_count", "quarantined_count", "publication")
        .join(counted(wh.read(run.tables["published"], batch_ids), "published_count"), BATCH, "left")
        .join(counted(staying, "quarantined_count"), BATCH, "left")
        .na.fill(0, ["published_count", "quarantined_count"])
        .withColumn("publication", F.lit(uuid.uuid4().hex))
    )
    wh.write_batches(fresh.select(*log.columns), run.tables["log"])
