"""Publishing named Parquet datasets so readers never see a partial write.

Layout of dataset ``name`` under an output folder::

    <out>/<name>/v-<stamp>-<id>/        Parquet files of one complete write
    <out>/<name>/_published/<stamp>-<id>.json   pointer, created after the write

A write goes to a fresh version folder; only when Spark has committed it is a
pointer file created (write, then atomic rename). Readers follow the newest
pointer, so a stopped run leaves at most an unreferenced folder behind and the
previous version stays readable. Nothing is deleted: replacing a dataset means
publishing a newer pointer. Row counts come from an ``Observation`` on the same
write, so the data is not evaluated a second time to count it.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelens.sinks import storage

POINTERS = "_published"
RUNS = "_runs"


@dataclass(frozen=True)
class Published:
    """One published version of a dataset."""

    name: str
    path: str
    rows: int
    fingerprint: str | None = None


def _join(*parts: str) -> str:
    return "/".join([parts[0].rstrip("/"), *[p.strip("/") for p in parts[1:]]])


def publish(
    df: DataFrame,
    out_dir: str,
    name: str,
    fingerprint: str | None = None,
    partition_by: list[str] | None = None,
) -> Published:
    """Write ``df`` as a new version of dataset ``name`` and point readers at it."""
    spark = df.sparkSession
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    version = _join(out_dir, name, f"v-{stamp}")
    observation = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
    counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = counted.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    rows = int(observation.get["rows"])
    pointer = {
        "name": name,
        "path": version,
        "rows": rows,
        "fingerprint": fingerprint,
        "schema": df.schema.json(),
    }
    storage.write_text_atomically(spark, _join(out_dir, name, POINTERS, f"{stamp}.json"), json.dumps(pointer))
    return Published(name, version, rows, fingerprint)


def _pointer(spark: SparkSession, out_dir: str, name: str) -> dict | None:
    folder = _join(out_dir, name, POINTERS)
    names = [n for n in storage.list_names(spark, folder) if n.endswith(".json")]
    if not names:
        return None
    return json.loads(storage.read_text(spark, _join(folder, names[-1])))


def latest(spark: SparkSession, out_dir: str, name: str) -> Published | None:
    """The newest published version of a dataset, or None."""
    info = _pointer(spark, out_dir, name)
    if info is None:
        return None
    return Published(info["name"], info["path"], int(info["rows"]), info.get("fingerprint"))


def read(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The newest published version of a dataset, with the schema it was written with."""
    info = _pointer(spark, out_dir, name)
    if info is None:
        raise FileNotFoundError(f"dataset {name!r} has not been published under {out_dir}")
    schema = T.StructType.fromJson(json.loads(info["schema"]))
    return spark.read.schema(schema).option("basePath", info["path"]).parquet(info["path"])


@contextmanager
def one_run(spark: SparkSession, out_dir: str) -> Iterator[str]:
    """A new folder for datasets that belong together.

    It becomes the current one when the block ends without an error, so readers
    who ask :func:`current_run` first see either all old or all new datasets.
    """
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    folder = _join(out_dir, f"run-{stamp}")
    yield folder
    storage.write_text_atomically(spark, _join(out_dir, RUNS, f"{stamp}.json"), json.dumps({"folder": folder}))


def current_run(spark: SparkSession, out_dir: str) -> str | None:
    """The folder with the datasets of the newest complete run, or None."""
    names = [n for n in storage.list_names(spark, _join(out_dir, RUNS)) if n.endswith(".json")]
    return json.loads(storage.read_text(spark, _join(out_dir, RUNS, names[-1])))["folder"] if names else None


def counts_frame(spark: SparkSession, published: list[Published]) -> DataFrame:
    """(dataset, rows) for a list of publications, in the given order."""
    return spark.createDataFrame(
        [(p.name, p.rows) for p in published], "dataset string, rows bigint"
    )
