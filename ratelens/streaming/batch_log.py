"""Exactly-once micro-batch output without deleting anything.

Structured Streaming replays a micro-batch after a failure with the same
batch id. ``BatchLog`` writes each batch to a fresh attempt folder and then
creates the batch's commit marker atomically; the first committed attempt
wins, and a replay of a committed batch writes nothing. Readers only see
committed attempts.

For keyed results (update output mode) every batch carries the full new value
of each key it touches, so the current table is, per key, the row of the
highest committed batch. ``compact`` folds everything up to a batch into one
snapshot (committed the same way), so reads scan the newest snapshot and the
batches after it instead of the whole history.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelens.sinks import storage

COMMITS = "_commits"
SNAPSHOTS = "_snapshots"


class BatchLog:
    """Append-only, batch-committed Parquet output under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _marker(self, batch_id: int) -> str:
        return f"{self.folder}/{COMMITS}/{batch_id:020d}.json"

    def committed(self, batch_id: int) -> bool:
        return storage.exists(self.spark, self._marker(batch_id))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch once; a replay of a committed batch is skipped."""
        if self.committed(batch_id):
            return
        path = f"{self.folder}/batch={batch_id:020d}/attempt-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        info = {"batch_id": batch_id, "path": path, "schema": df.schema.json()}
        storage.write_text_atomically(self.spark, self._marker(batch_id), json.dumps(info))

    def _markers(self, folder: str) -> list[dict]:
        names = storage.list_names(self.spark, f"{self.folder}/{folder}")
        return [
            json.loads(storage.read_text(self.spark, f"{self.folder}/{folder}/{n}"))
            for n in names
            if n.endswith(".json")
        ]

    def _snapshot(self) -> dict | None:
        snapshots = self._markers(SNAPSHOTS)
        return snapshots[-1] if snapshots else None

    def _commits(self) -> list[dict]:
        """The newest snapshot (as a commit of its batch id) and the commits after it."""
        snapshot = self._snapshot()
        upto = -1 if snapshot is None else int(snapshot["batch_id"])
        later = [c for c in self._markers(COMMITS) if int(c["batch_id"]) > upto]
        return ([snapshot] if snapshot else []) + later

    def read_all(self, schema=None) -> DataFrame | None:
        """Every committed row, with its ``_batch`` id; before the first commit no row, or None without a schema.

        One scan over the newest snapshot and the committed attempt folders
        after it; the batch id comes from each file's path.
        """
        commits = self._commits()
        if not commits and schema is None:
            return None
        if not commits:
            return self.spark.createDataFrame([], schema).withColumn("_batch", F.lit(None).cast("long"))
        schema = schema or T.StructType.fromJson(json.loads(commits[0]["schema"]))
        rows = self.spark.read.schema(schema).parquet(*[c["path"] for c in commits])
        batch = F.regexp_extract(F.col("_metadata.file_path"), r"(?:batch|snapshot)=([0-9]+)", 1)
        return rows.withColumn("_batch", batch.cast("long"))

    def compact(self, keys: Sequence[str], batch_id: int) -> None:
        """Fold every committed batch up to ``batch_id`` into one snapshot of the latest rows."""
        marker = f"{self.folder}/{SNAPSHOTS}/{batch_id:020d}.json"
        if storage.exists(self.spark, marker):
            return
        current = self.read_latest(keys)
        if current is None:
            return
        path = f"{self.folder}/snapshot={batch_id:020d}/attempt-{uuid.uuid4().hex}"
        current.write.mode("errorifexists").parquet(path)
        info = {"batch_id": batch_id, "path": path, "schema": current.schema.json()}
        storage.write_text_atomically(self.spark, marker, json.dumps(info))

    def read_latest(self, keys: Sequence[str], schema=None) -> DataFrame | None:
        """Per key, the row of the highest committed batch."""
        rows = self.read_all(schema)
        if rows is None:
            return None
        w = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
        return (
            rows.withColumn("_newest", F.row_number().over(w))
            .where(F.col("_newest") == 1)
            .drop("_newest", "_batch")
        )
