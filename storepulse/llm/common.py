"""Helpers shared by the corpus operators.

The operators that need Python run it inside Spark tasks, one Arrow batch at a
time.  Whatever columns a table has besides the ones an operator reads pass
through; an input column with the name of a result column is replaced.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` less the columns that results named ``names`` replace."""
    taken = {n.lower() for n in names}
    return df.select(*[df[c] for c in df.columns if c.lower() not in taken])


def spare_names(df: DataFrame, *wanted: str) -> list[str]:
    """Names for passing columns that no column of ``df`` has, letter case aside."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges from ``start`` up to ``end``, one range after another."""
    size = end - start
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def parts_of(batch: pa.RecordBatch, nbytes: int) -> Iterator[pa.RecordBatch]:
    """A batch in slices of about ``nbytes``; a larger row has a slice of its own."""
    each = [0] * batch.num_rows
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            each = [a + len(b.as_buffer() or b"") if b.is_valid else a for a, b in zip(each, column, strict=True)]
    first, size = 0, 0
    for i, n in enumerate(each):
        if i > first and size + n > nbytes:
            yield batch.slice(first, i - first)
            first, size = i, 0
        size += n
    yield batch.slice(first)


def append_columns(
    df: DataFrame,
    inputs: list[str],
    outputs: T.StructType,
    start: Callable[[], Callable[..., list[pa.Array]]],
    batch_bytes: int | None = None,
) -> DataFrame:
    """Append ``outputs`` to every row of ``df``, computed batch by batch.

    ``start`` runs once per task and returns the function that turns the
    Arrow arrays of ``inputs`` into the arrays of ``outputs``.  With ``batch_bytes`` it
    gets about so much text at a time, which bounds what large results take.
    """
    taken = {f.name.lower() for f in outputs}
    names = df.columns
    kept = [i for i, c in enumerate(names) if c.lower() not in taken]
    at = [names.index(c) for c in inputs]
    schema = T.StructType([df.schema.fields[i] for i in kept] + list(outputs.fields))
    labels = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in parts_of(batch, batch_bytes) if batch_bytes else [batch]:
                if part.num_rows:
                    new = work(*[part.column(i) for i in at])
                    yield pa.RecordBatch.from_arrays([part.column(i) for i in kept] + new, names=labels)

    return df.mapInArrow(run, schema)


def tokenizer_bytes(path: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A tokenizer file's content; by default ``name`` in the folder TOKENIZER_DIR.

    Only Spark's driver reads the file.  Its bytes (under a few MB) travel with the
    tasks, so executors need no copy on their own disks.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
