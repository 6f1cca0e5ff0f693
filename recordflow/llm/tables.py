"""Shared steps of the operators: picking columns, storing intermediate tables, cutting Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.session import run_folder

# Characters of text that a task works on at once; one longer text makes a block of its own.
BLOCK_BYTES = 4_000_000


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Later steps start from the files, so a lost executor doesn't repeat the work behind them,
    and row ids stay as they were written.
    """
    path = f"{run_folder(df.sparkSession, 'llm')}/{purpose}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_of(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, text)`` of a table, with null texts as empty ones."""
    return docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))


def schema_with(id_type: T.DataType, columns: str) -> T.StructType:
    """``doc_id`` of the given type, followed by columns in DDL form."""
    return T.StructType([T.StructField("doc_id", id_type), *T.StructType.fromDDL(columns).fields])


def text_blocks(batches: Iterator[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the ``text`` of each holds ``limit`` bytes at most, one row at least."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
        start, before = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(sizes, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start, before = stop, int(sizes[stop - 1])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column as one array, and where each text begins in it, with the end as last."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]
