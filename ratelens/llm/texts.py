"""Shared plumbing of the text operators: Arrow batches in, plain columns out.

Every operator keeps the caller's id column as it is (any type, nulls and
repeats included) and reads only that column and the text, so other columns,
whatever their names, never clash with the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import ratelens.llm
from ratelens.session import run_folder

# Tasks carry the operators' code with them, so executors need no installed copy.
cloudpickle.register_pickle_by_value(ratelens.llm)

#: Texts handed to an operator function at a time; keeps a worker's memory flat.
CHUNK_BYTES = 4 << 20


def map_texts(
    documents: DataFrame,
    text_column: str,
    fields: str,
    function: Callable[[Iterator[list[str | None]]], Iterable[dict[str, object]]],
    keep: str = "doc_id",
) -> DataFrame:
    """One output row per document: the ``keep`` column and the computed ``fields``.

    ``function`` runs once per partition. It takes an iterator over lists of
    texts (None for null) and yields, for each list, a dict of equally long
    columns named as in ``fields`` (a Spark DDL string).
    """
    source = documents.select(F.col(keep).alias("kept"), F.col(text_column).cast("string").alias("text"))
    types = StructType.fromDDL(fields)
    schema = StructType([source.schema["kept"], *types.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.Array] = []

        def chunks() -> Iterator[list[str | None]]:
            for batch in batches:
                for part in slices(batch):
                    kept.append(part.column(0))
                    yield part.column(1).to_pylist()

        for columns in function(chunks()):
            ids = kept.pop(0)
            arrays = [ids, *(as_array(columns[name]) for name in types.names)]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return source.mapInArrow(run, schema).withColumnRenamed("kept", keep)


def as_array(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about CHUNK_BYTES each, one row at least.

    Memory of earlier batches goes back to the system, as workers live on after their task.
    """
    pa.default_memory_pool().release_unused()
    rows = batch.num_rows
    step = max(1, int(rows * CHUNK_BYTES / max(CHUNK_BYTES, batch.nbytes)))
    for start in range(0, rows, step):
        yield batch.slice(start, step)


#: Tables written since ``temporary_tables`` was entered, innermost call last.
_written: list[list[DataFrame]] = []


def staged(frame: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Cuts the lineage, so a lost executor costs a reread and not a recomputation,
    and lets several later steps share one pass over the texts.
    """
    spark = frame.sparkSession
    path = f"{run_folder(spark, label)}/{label}.parquet"
    frame.write.option("compression", "zstd").parquet(path)
    result = spark.read.schema(frame.schema).parquet(path)
    result.staged_path = path
    if _written:
        _written[-1].append(result)
    return result


def discard(frame: DataFrame) -> None:
    """Delete the files of a table that ``staged`` wrote, once nothing reads it any more."""
    path = frame.sparkSession._jvm.org.apache.hadoop.fs.Path(frame.staged_path)
    path.getFileSystem(frame.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables staged inside the block when it ends; what was made of them must be written by then."""
    _written.append([])
    try:
        yield
    finally:
        for frame in _written.pop():
            discard(frame)
