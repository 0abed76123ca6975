"""Batch-partitioned Parquet tables under one root folder.

Every table the gate writes (staging, audit, quarantine, published, gold, gate log) is a
Parquet folder partitioned by ``batch_id``. Writing a batch means replacing exactly that
batch's partition (dynamic partition overwrite), so rerunning a batch never duplicates rows
and leaves every other batch alone, and a stopped write is repaired by writing the batch
again. Spark's commit protocol moves a batch's files into place only when its job commits;
half-written task output stays in hidden staging folders that readers ignore.

The root must be on storage every executor sees. By default it lies under the session's
checkpoint folder (``spark.checkpoint.dir``), the cluster's shared scratch space.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
_SCHEMA_FILE = "_table_schema.json"
# The partition folder's value for a null or empty batch id.
_UNNAMED = "__HIVE_DEFAULT_PARTITION__"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    It is read from the session (``SparkContext.getCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting). Only a local-mode session without one gets a fresh
    temporary folder; on a cluster a missing setting is an error, because a machine-local
    folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trialguard-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


class Warehouse:
    """Named batch-partitioned tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> Warehouse:
        """A new, empty warehouse below the session's checkpoint folder."""
        return cls(spark, f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _jvm_fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return jpath, jpath.getFileSystem(conf)

    def exists(self, table: str) -> bool:
        """Whether the table was created to the end: its schema file is written last."""
        jpath, fs = self._jvm_fs(f"{self.path(table)}/{_SCHEMA_FILE}")
        return bool(fs.exists(jpath))

    def _write_schema(self, table: str, schema: T.StructType) -> None:
        jpath, fs = self._jvm_fs(f"{self.path(table)}/{_SCHEMA_FILE}")
        out = fs.create(jpath, True)
        try:
            out.write(bytearray(schema.json().encode("utf-8")))
        finally:
            out.close()

    def schema(self, table: str) -> T.StructType:
        jpath, fs = self._jvm_fs(f"{self.path(table)}/{_SCHEMA_FILE}")
        stream = fs.open(jpath)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            text = "".join(iter(reader.readLine, None))
        finally:
            stream.close()
        return T.StructType.fromJson(json.loads(text))

    def ensure(self, table: str, schema: T.StructType, partition_column: str = BATCH) -> bool:
        """Create the table, empty, unless it exists. Returns True when it was created."""
        if self.exists(table):
            return False
        self.spark.createDataFrame([], schema).write.mode("overwrite").partitionBy(
            partition_column
        ).parquet(self.path(table))
        self._write_schema(table, schema)
        return True

    def write_batches(
        self,
        df: DataFrame,
        table: str,
        partition_column: str = BATCH,
        batch_ids: Sequence[str] = (),
    ) -> None:
        """Replace the partitions present in ``df`` and those of ``batch_ids``; all others stay
        untouched.

        A listed batch without rows in ``df`` loses the rows it had: what its partition held
        before is overwritten with no rows. Nothing is written for one that had none.

        The rows are rebalanced on the partition column first: Adaptive Query Execution
        gathers each batch into few files and splits a batch too large for one task, so
        neither many small batches nor one huge batch yields a flood of tiny files or a
        straggler task.
        """
        self.ensure(table, df.schema, partition_column)
        before = self._partition_files(table, partition_column, batch_ids)
        (
            df.hint("rebalance", partition_column)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_column)
            .parquet(self.path(table))
        )
        if before:
            after = self._partition_files(table, partition_column, batch_ids)
            columns = T.StructType([f for f in df.schema.fields if f.name != partition_column])
            nothing = self.spark.createDataFrame([], columns).coalesce(1)
            for folder, files in before.items():
                if after.get(folder) == files:  # the batch has no new rows
                    nothing.write.mode("overwrite").parquet(f"{self.path(table)}/{folder}")

    def _partition_files(self, table: str, partition_column: str, batch_ids: Sequence[str]) -> dict[str, set[str]]:
        """The file names in each existing partition folder of the listed batches."""
        if not batch_ids:
            return {}
        wanted = {b or _UNNAMED for b in batch_ids}
        jpath, fs = self._jvm_fs(self.path(table))
        found = {}
        for folder in (status.getPath() for status in fs.listStatus(jpath) if status.isDirectory()):
            name = folder.getName()
            column, _, value = name.partition("=")
            if column == partition_column and unquote(value) in wanted:
                found[name] = {status.getPath().getName() for status in fs.listStatus(folder)}
        return found

    def read(self, table: str, batch_ids: list[str] | None = None) -> DataFrame:
        """The table with its declared column order; ``batch_ids`` prunes partitions.

        Partitions can't tell an empty batch id from a missing one; both read as empty text.
        """
        schema = self.schema(table)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path(table))
            .parquet(self.path(table))
            .select(*(F.coalesce(BATCH, F.lit("")).alias(BATCH) if c == BATCH else c for c in schema.fieldNames()))
        )
        if batch_ids is not None:
            df = df.where(F.col(BATCH).isin(list(batch_ids)))
        return df


def table_names(base: str) -> dict[str, str]:
    """The family of tables the gate keeps for one landed table."""
    return {
        "published": base,
        "staging": f"{base}_staging",
        "audit": f"{base}_audit",
        "quarantine": f"{base}_quarantine",
        "log": f"{base}_gate_log",
    }
