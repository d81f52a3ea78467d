"""Shared pieces of the text operators: words, staged tables, Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.session import fresh_dir

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"

#: Rows and bytes handled together in a Python worker; a single row may be longer.
SLICE, SLICE_BYTES = 256, 1 << 25


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    The written table replaces the plan behind ``df``: later steps, and tasks that
    are repeated after an executor is lost, read it instead of computing it again.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of at most ``SLICE`` rows and ``SLICE_BYTES`` bytes, or one row."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            yield from _halved(batch.slice(start, SLICE))


def _halved(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    half = rows.num_rows // 2
    if half and rows.nbytes > SLICE_BYTES:
        yield from _halved(rows.slice(0, half))
        yield from _halved(rows.slice(half))
    else:
        yield rows


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
