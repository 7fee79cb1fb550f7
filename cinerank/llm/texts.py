"""Shared helpers: running a Python function over document batches in tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
         "boolean": pa.bool_(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
         "array<double>": pa.list_(pa.float64()), "array<binary>": pa.list_(pa.binary()),
         "array<string>": pa.list_(pa.string())}


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only the two columns that text operators read; extra columns are ignored."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))


def slices(batch: pa.RecordBatch, most: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of whole rows with about ``most`` bytes of ``text`` each."""
    size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    edges = np.flatnonzero(np.diff(np.cumsum(size, dtype=np.int64) // most)) + 1
    for a, b in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows]):
        yield batch.slice(a, b - a)


def map_columns(frame: DataFrame, columns: Callable, fields: dict[str, str],
                most: int | None = None) -> DataFrame:
    """Apply ``columns`` to each Arrow batch of ``frame``.

    ``columns`` gets one Arrow array per column of ``frame`` and returns the
    new columns in the order of ``fields`` (name to type).  The session's Arrow
    limits bound a batch, so a task never holds more than one batch of texts;
    ``most`` hands it over in parts of about so many bytes.
    """
    schema = pa.schema([(name, ARROW[kind]) for name, kind in fields.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (slices(batch, most) if most else [batch]) if batch.num_rows else []:
                made = columns(*part.columns)
                yield pa.RecordBatch.from_arrays(
                    [values if isinstance(values, pa.Array) else pa.array(values, kind)
                     for values, kind in zip(made, schema.types)], schema=schema)

    return frame.mapInArrow(run, ", ".join(f"`{n}` {k}" for n, k in fields.items()))


def binaries(flat: np.ndarray, size: np.ndarray, kind: pa.DataType = pa.binary()) -> pa.Array:
    """One value per stretch of ``size`` items of ``flat``, without copying them."""
    ends = np.concatenate([[0], np.cumsum(size)]) * flat.itemsize
    large = pa.large_string() if kind == pa.string() else pa.large_binary()
    return pa.Array.from_buffers(large, len(size), [None, pa.py_buffer(ends.astype(np.int64)),
                                                    pa.py_buffer(flat)]).cast(kind)
