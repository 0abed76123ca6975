"""Continuous gating of landed rows with Structured Streaming.

Rows arrive as a file stream. A landed batch is gated only once it is complete, so no row is ever
published and later found invalid, in whatever order rows arrive:

1. each micro-batch's rows are appended to an arrivals table, partitioned by micro-batch
   id, so a replayed micro-batch overwrites its own rows instead of adding them again;
2. a small progress table counts each landed batch's rows per micro-batch;
3. a batch closes when as many of its rows have arrived as its sender announced. Without an
   announcement, nothing but the end of the available input (:meth:`GateStream.flush`) closes it: a
   pause says nothing about rows still to come. Closed batches are gated exactly as the batch job does
   (stage, audit, quarantine, publish, log), and the rule's alerts for them are written;
4. once a batch's alerts are written, it is noted as gated, with the last micro-batch it took in. Rows
   that arrive for it after that change nothing that was published; they are kept and listed by
   :meth:`GateStream.late_rows`, to be gated as a batch of their own or by a rerun of the batch job.

Spark's checkpoint records which files were consumed. A stop before a batch's note is written
leaves the batch closed but not noted, so a restart gates it again and neither loses nor repeats rows
or alerts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trialguard.operators.checks import Suite
from trialguard.plans.ingest import GateRun, gate_table
from trialguard.plans.warehouse import BATCH, Warehouse

EPOCH = "_epoch"
AlertWriter = Callable[[Warehouse, list[str]], None]


class GateStream:
    """Gate one landed table continuously into a warehouse.

    `announced` has the number of rows to expect, `rows`, of each batch_id whose sender tells it.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse: Warehouse,
        suite: Suite,
        table: str,
        schema: T.StructType,
        announced: DataFrame | None = None,
        on_published: AlertWriter | None = None,
    ):
        self.spark = spark
        self.run = GateRun(warehouse, suite, table)
        self.schema = schema
        self.announced = announced
        self.on_published = on_published
        self.arrivals = f"{table}_arrivals"
        self.progress = f"{table}_stream_progress"
        self.gated = f"{table}_stream_gated"

    # -- per micro-batch ---------------------------------------------------------------------

    def _record(self, rows: DataFrame, epoch_id: int) -> None:
        wh = self.run.warehouse
        wh.write_batches(rows.withColumn(EPOCH, F.lit(epoch_id).cast("long")), self.arrivals, EPOCH)
        counts = rows.groupBy(F.coalesce(BATCH, F.lit("")).alias(BATCH)).agg(F.count(F.lit(1)).alias("rows"))
        wh.write_batches(counts.withColumn(EPOCH, F.lit(epoch_id).cast("long")), self.progress, EPOCH)

    def _open_batches(self) -> DataFrame | None:
        """(batch_id, rows, epoch) of batches that weren't gated yet."""
        wh = self.run.warehouse
        if not wh.exists(self.progress):
            return None
        arrived = wh.read(self.progress).groupBy(BATCH).agg(F.sum("rows").alias("rows"), F.max(EPOCH).alias("epoch"))
        return arrived.join(wh.read(self.gated), BATCH, "left_anti") if wh.exists(self.gated) else arrived

    def _gate(self, batches: DataFrame) -> None:
        """Gate the batches with all their rows, write their alerts, then note them as done."""
        epochs = {r[BATCH]: r["epoch"] for r in batches.collect()}
        if not epochs:
            return
        wh, batch_ids = self.run.warehouse, sorted(epochs)
        # Only the micro-batches that brought rows of these batches are read.
        brought = wh.read(self.progress).where(F.col(BATCH).isin(batch_ids)).select(EPOCH).distinct().collect()
        landed = wh.read(self.arrivals).where(F.col(EPOCH).isin([r[EPOCH] for r in brought])).where(F.coalesce(BATCH, F.lit("")).isin(batch_ids)).drop(EPOCH)
        gate_table(self.run, landed, batch_ids=batch_ids, resume=False)
        if self.on_published is not None:
            self.on_published(wh, batch_ids)
        done = self.spark.createDataFrame(list(epochs.items()), f"{BATCH} string, gated_epoch long")
        wh.write_batches(done, self.gated)

    def process(self, rows: DataFrame, epoch_id: int) -> None:
        """``foreachBatch`` handler: record arrivals, then gate the batches that are complete."""
        self._record(rows, epoch_id)
        if self.announced is not None:
            expected = self.announced.select(F.coalesce(BATCH, F.lit("")).alias(BATCH), F.col("rows").alias("expected"))
            self._gate(self._open_batches().join(expected, BATCH).where("rows >= expected"))

    def flush(self) -> None:
        """Gate every batch still open; to be called when no more of their rows will come."""
        open_batches = self._open_batches()
        if open_batches is not None:
            self._gate(open_batches)

    def late_rows(self) -> DataFrame:
        """Rows that arrived after their batch was gated."""
        wh = self.run.warehouse
        gated = wh.read(self.gated).withColumnRenamed(BATCH, "_gated")
        arrived = wh.read(self.arrivals)
        late = arrived.join(gated, F.coalesce(BATCH, F.lit("")) == F.col("_gated")).where(F.col(EPOCH) > F.col("gated_epoch"))
        return late.select(*(c for c in arrived.columns if c != EPOCH))

    # -- running -----------------------------------------------------------------------------

    def start(self, source: str, checkpoint: str, files_per_trigger: int | None = None,
              available_now: bool = True) -> StreamingQuery:
        reader = self.spark.readStream.schema(self.schema)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        stream = reader.parquet(source)
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def run_to_end(self, source: str, checkpoint: str, files_per_trigger: int | None = None) -> None:
        """Consume everything available, then close the batches still open."""
        query = self.start(source, checkpoint, files_per_trigger)
        query.awaitTermination()
        self.flush()


# -- alert writers ---------------------------------------------------------------------------

def cold_chain_alerts(config) -> AlertWriter:
    """Write breach alerts of newly published shipment batches (one per breached row)."""
    from trialguard.plans import gold

    def write(wh: Warehouse, batch_ids: list[str]) -> None:
        gold.refresh(wh, "shipments", config, batch_ids)
        alerts = wh.read(gold.COLD_CHAIN, batch_ids).where(F.col("is_breach")).select(
            "shipment_id", "batch_id", "severity", "breach_start", "breach_end",
            "breach_duration_minutes", "max_excursion_c",
        )
        wh.write_batches(alerts, "cold_chain_alerts", batch_ids=batch_ids)

    return write


def dosing_alerts(config) -> AlertWriter:
    """Write deviation alerts of newly published dosing batches."""
    from trialguard.plans import gold

    def write(wh: Warehouse, batch_ids: list[str]) -> None:
        gold.refresh(wh, "dosing_events", config, batch_ids)
        alerts = wh.read(gold.DOSING, batch_ids).where(F.col("is_deviation")).select(
            "event_id", "batch_id", "delta_days", "severity", "source"
        )
        wh.write_batches(alerts, "dosing_alerts", batch_ids=batch_ids)

    return write
