"""Running totals and dense ordinals that never put a whole series in one task.

A plain ``row_number().over(Window.partitionBy(key).orderBy(...))`` sorts every
row of a key in a single task, so one hot series (a third of all rows) would
serialise the job.  Here each key is cut into *buckets*: ranges of the order
key whose rows are bounded in number.  The job then

1. sums each bucket (a small table, one row per bucket),
2. prefix-sums those bucket totals per key (windows over the small table),
3. joins the offsets back, and
4. finishes with a window per (key, bucket), whose partitions are bounded.

A bucket column must be monotone in the order: rows in a lower bucket come
before rows in a higher bucket of the same key.  Two ways to build one:

* ``integer_bucket``: ``floor(order / width)`` for an integral order key that is
  unique within its key, so no bucket holds more than ``width`` rows.
* ``range_bucket``: the partition of a range partitioning, for keys such as
  scores or rates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecast.session import fresh_dir

BUCKET = "_bucket"
DEFAULT_BUCKET_WIDTH = 1 << 18
# Buckets per second-level group when the bucket offsets are themselves summed
# in buckets; two levels bound every window whatever the number of buckets.
OFFSET_FANOUT = 1 << 12


def integer_bucket(order: Column, width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    """Bucket of an integral order key: at most ``width`` distinct values each."""
    return F.floor(order / F.lit(width)).cast("long")


def range_bucket(df: DataFrame, order: Sequence[str], out: str = BUCKET) -> DataFrame:
    """Add ``out``, a range bucket of the columns ``order`` (keys first, then the order key).

    Spark range-partitions the rows by splitters that it samples, and a row's partition is
    its bucket, so a hot key spreads over as many buckets as its rows need.  Rows
    equal in ``order`` share one.  The rows are written with their bucket and read back,
    because partitions could differ if they were computed again.
    """
    path = fresh_dir(df.sparkSession, "ranges")
    df.repartitionByRange(*order).withColumn(out, F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def bucket_offsets(
    totals: DataFrame, keys: Sequence[str], measures: Mapping[str, str], bucket: str = BUCKET,
    levels: int = 2, sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """What comes before each bucket: keys, bucket and ``_o_<measure>`` per measure.

    ``totals`` holds the column that ``measures`` names per measure, summed by bucket.  With ``levels`` above 1
    it is written first: it is small, and costly to find a second time.  ``levels`` and ``sums`` are
    those of ``running_totals``.
    """
    keys = list(keys)
    if levels > 1:
        path = fresh_dir(totals.sparkSession, "bucket-totals")
        totals.write.parquet(path)
        totals = totals.sparkSession.read.parquet(path)
        upper = f"{bucket}_up"
        staged = totals.withColumn(upper, F.floor(F.col(bucket) / F.lit(OFFSET_FANOUT)).cast("long"))
        summed = running_totals(
            staged, keys, [F.col(bucket)], {f"_o_{n}": F.col(c) for n, c in measures.items()},
            bucket=upper, inclusive=False, levels=levels - 1,
        )
        offsets = summed.select(*keys, bucket, *[F.col(f"_o_{n}") for n in measures])
    else:
        before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(
            *keys,
            bucket,
            *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_o_{n}") for n, c in measures.items()],
        )
    if sums:
        whole = totals.groupBy(*keys).agg(*[F.sum(measures[n]).alias(c) for n, c in sums.items()])
        offsets = offsets.join(whole, on=keys)
    return offsets


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
    bucket: str = BUCKET,
    inclusive: bool = True,
    totals: DataFrame | None = None,
    levels: int = 2,
    sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add, per measure, its running sum within ``keys`` in ``order``.

    ``bucket`` names an existing bucket column (see the module text).  The sum
    includes the current row when ``inclusive``; otherwise it covers only the
    rows before it.  Keys must not be null.

    ``totals`` may supply the per-bucket sums (keys, bucket and one column per
    measure) from a cheaper, narrower plan; otherwise they are summed from
    ``df`` itself, which reads ``df`` twice.

    The per-bucket offsets are a running sum over the bucket table; with
    ``levels`` above 1 that sum is computed the same way, in groups of
    ``OFFSET_FANOUT`` buckets, so a key with very many buckets still never
    lands in one task.

    ``sums`` maps measures to columns that get their sum over the whole key.  It comes
    with the offsets, so the rows are not joined, or shuffled, by the key alone.
    """
    keys = list(keys)
    mcols = {name: f"_m_{name}" for name in measures}
    tagged = df.withColumns({mcols[n]: m.cast("long") for n, m in measures.items()})
    if totals is None:
        totals = tagged.groupBy(*keys, bucket).agg(
            *[F.sum(mcols[n]).alias(mcols[n]) for n in measures]
        )
    else:
        totals = totals.select(*keys, bucket, *[F.col(n).alias(mcols[n]) for n in measures])
    offsets = bucket_offsets(totals, keys, {n: mcols[n] for n in measures}, bucket, levels, sums)
    joined = tagged.join(offsets, on=[*keys, bucket], how="inner")
    end = Window.currentRow if inclusive else -1
    within = (
        Window.partitionBy(*keys, bucket)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, end)
    )
    out = joined.withColumns(
        {
            n: (F.col(f"_o_{n}") + F.coalesce(F.sum(mcols[n]).over(within), F.lit(0))).cast("long")
            for n in measures
        }
    )
    return out.drop(*mcols.values(), *[f"_o_{n}" for n in measures])


def dense_ordinal(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    out: str,
    width: int = DEFAULT_BUCKET_WIDTH,
    counted: Column | None = None,
    size: str | None = None,
) -> DataFrame:
    """0-based dense rank of ``order_col`` (integral, unique per key) within ``keys``.

    With ``counted``, only rows where it is true are numbered, by how many
    counted rows come before them; other rows get null.  ``size`` names a column for the
    number of (counted) rows of the key.
    """
    flag = F.lit(True) if counted is None else counted
    staged = df.withColumn(BUCKET, integer_bucket(F.col(order_col), width)).withColumn(
        "_counted", flag
    )
    ranked = running_totals(
        staged, keys, [F.col(order_col)], {out: F.col("_counted").cast("long")},
        sums={out: size} if size else None,
    )
    return ranked.withColumn(
        out, F.when(F.col("_counted"), F.col(out) - 1).otherwise(F.lit(None).cast("long"))
    ).drop(BUCKET, "_counted")
