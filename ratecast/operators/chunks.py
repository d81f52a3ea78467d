"""Feature rows derived where they are read, from series that are kept in chunks.

A feature row repeats its neighbours' values, so a table of feature rows is many times as large as its series.
Here a series is written once, as one array per column for each range of the order key.  Readers
get the few values before and after a chunk from a small table of chunk ends, and derive label, lags,
means and differences with plain array access: no window, sort or shuffle runs when the rows are read again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecast.operators.features import FeatureSpec, windowed
from ratecast.operators.ordinals import BUCKET, bucket_offsets
from ratecast.operators.splits import RANK, SIZE

#: Distinct values of the order key that a chunk spans.
CHUNK_WIDTH = 1 << 13
#: Small files let every core read a share of the chunks, however well these compress.
CHUNKS_PER_FILE = 16
#: The ends and the ranks of up to so many chunks are sent to every task; otherwise the chunks are shuffled once to meet them.
SENT_ENDS, SENT_RANKS = 1 << 17, 1 << 19


def _last(values: Column, n: int) -> Column:
    return F.slice(values, F.greatest(F.size(values) - (n - 1), F.lit(1)), n)


def _finite(*values: Column) -> Column:
    return sum((v * 0.0 for v in values[1:]), values[0] * 0.0) == 0.0


def _written(chunks: DataFrame, path: str) -> DataFrame:
    chunks.write.option("maxRecordsPerFile", CHUNKS_PER_FILE).parquet(path, compression="zstd")
    return chunks.sparkSession.read.parquet(path)


def write_chunks(lines: DataFrame, path: str, spec: FeatureSpec, order: str = "seq") -> DataFrame:
    """Write the rows of each key and ``BUCKET`` as one row of arrays, sorted by ``order``.

    ``lines`` holds the keys, ``BUCKET``, ``order`` and the values, none of them null.  If it is partitioned by keys and
    ``BUCKET``, its rows aren't shuffled.
    """
    values = [F.col(v) for v in spec.values]
    packed = lines.groupBy(*spec.keys, BUCKET).agg(
        F.sort_array(F.collect_list(F.struct(order, *values))).alias("_lines"), F.bool_and(_finite(*values)).alias("_finite")
    )
    return _written(packed.select(*spec.keys, BUCKET, "_finite", *[F.col(f"_lines.{c}") for c in (order, *spec.values)]), path)


def _chunk_ends(chunks: DataFrame, spec: FeatureSpec, reach: int) -> DataFrame:
    """Per chunk: the position of its first row, the up to ``reach`` values before it, and the target after it."""
    n = F.size(spec.target).cast("long")
    totals = chunks.select(*spec.keys, BUCKET, n.alias("rows"), F.lit(1).cast("long").alias("chunks"))
    offsets = bucket_offsets(totals, spec.keys, {"rows": "rows", "chunks": "chunks"})
    own = chunks.select(
        *spec.keys, BUCKET, F.col(spec.target)[0].alias("_first"), *[_last(F.col(v), reach).alias(f"_last_{v}") for v in spec.values]
    )

    def neighbours(w: Window) -> dict[str, Column]:
        earlier = w.rowsBetween(-reach, -1)  # no chunk is empty
        before = {f"_before_{v}": _last(F.flatten(F.collect_list(f"_last_{v}").over(earlier)), reach) for v in spec.values}
        return before | {"_after": F.lead("_first").over(w)}

    by_chunk = FeatureSpec(keys=spec.keys, order="_o_chunks", lags=(reach,), widths=(), periods=())
    ends = windowed(own.join(offsets, [*spec.keys, BUCKET]), neighbours, by_chunk)
    before = [f"_before_{v}" for v in spec.values]
    tame = F.forall(F.concat(*before), lambda v: _finite(v))
    return ends.select(*spec.keys, BUCKET, F.col("_o_rows").alias("_start"), *before, "_after", tame.alias("_tame"))


def _derived(spec: FeatureSpec, at) -> dict[str, Column]:
    """The derived columns of a row, where ``at(v, k)`` is the value of column v k rows earlier."""
    t = spec.target
    # The oldest value is added first, as a window's mean does.
    mean = lambda v, n: sum((at(v, k) for k in range(n, 0, -1)), F.lit(0.0)) / F.lit(float(n))
    return {
        **{f"{v}_lag_{k}": at(v, k) for k in spec.lags for v in spec.values},
        **{f"{v}_MA_{n}": mean(v, n) for n in spec.widths for v in spec.values},
        **{f"{t}_change_{k}": at(t, 0) - at(t, k) for k in spec.periods},
    }


def ranked_chunk_features(chunks: DataFrame, path: str, spec: FeatureSpec, order: str = "seq") -> DataFrame:
    """The rows that ``feature_rows`` keeps of a series written by ``write_chunks``, with their rank and number.

    Returns keys, ``order``, the position, the values, the label, the derived columns, ``_n`` and ``_rank``.  The
    chunks with the values around them, and small tables of chunk ends and ranks, are written below ``path``.
    """
    spark, keys, reach = chunks.sparkSession, list(spec.keys), max(*spec.lags, *spec.periods)
    if reach < max(spec.widths):
        raise ValueError("a lag or difference must reach as far as the widest mean")
    ends, ranks = os.path.join(path, "ends"), os.path.join(path, "ranks")
    _chunk_ends(chunks, spec, reach).write.parquet(ends)
    # Each array starts with the values before the chunk, and the target's ends with the one after it.
    lead = F.size(f"_before_{spec.target}")
    whole = [F.concat(f"_before_{v}", v, *([F.array("_after")] if v == spec.target else [])).alias(f"_all_{v}") for v in spec.values]
    ends = spark.read.parquet(ends)
    series = _written(
        chunks.join(F.broadcast(ends) if ends.count() <= SENT_ENDS else ends, [*keys, BUCKET]).select(
            *keys, BUCKET, order, lead.alias("_lead"), (F.col("_start") - lead).alias("_start"), (F.col("_finite") & F.col("_tame")).alias("_finite"), *whole
        ),
        os.path.join(path, "series"),
    )
    last = F.col("_lead") + F.size(order) - 1
    none = F.array().cast("array<int>")
    places = F.when(last >= reach, F.sequence(F.lit(reach), last)).otherwise(none)

    def lacking(place: Column) -> Column:
        return F.exists(F.array(*_derived(spec, lambda v, k: F.col(f"_all_{v}")[place - k]).values()), F.isnan)

    # Only infinite values can make a derived one NaN.
    found = series.select(*keys, BUCKET, F.size(places).alias("_size"), F.when(F.col("_finite"), none).otherwise(F.filter(places, lacking)).alias("_lacking"))
    lacks = os.path.join(path, "lacking")
    found.write.parquet(lacks)
    found = spark.read.parquet(lacks)
    counts = found.select(*keys, BUCKET, (F.col("_size") - F.size("_lacking")).cast("long").alias("rows"))
    offsets = bucket_offsets(counts, keys, {"rows": "rows"}, sums={"rows": SIZE})
    found.join(offsets, [*keys, BUCKET]).drop("_size").write.parquet(ranks)
    kept = F.when(F.size("_lacking") == 0, places).otherwise(F.array_except(places, "_lacking"))
    ranks = spark.read.parquet(ranks)
    if ranks.count() <= SENT_RANKS:
        ranked = series.join(F.broadcast(ranks), [*keys, BUCKET])
    else:
        ranked = _written(series.join(ranks, [*keys, BUCKET]), os.path.join(path, "ranked"))
    exploded = ranked.select("*", F.posexplode(kept).alias("_number", "_place"))
    place = F.col("_place")
    near = {(v, k): F.col(f"_all_{v}")[place - k].alias(f"_{v}_{k}") for v in spec.values for k in range(reach + 1)}
    rows = exploded.select(
        *keys, F.col(order)[place - F.col("_lead")].alias(order), (F.col("_start") + place).alias(spec.order), *near.values(),
        F.col(f"_all_{spec.target}")[place + 1].alias("_next"), SIZE, (F.col("_o_rows") + F.col("_number")).alias(RANK),
    )
    at = lambda v, k: F.col(f"_{v}_{k}")
    label = F.coalesce(F.col("_next") > at(spec.target, 0), F.lit(False)).cast("int")
    values = [*[at(v, 0).alias(v) for v in spec.values], label.alias(spec.label), *[c.alias(n) for n, c in _derived(spec, at).items()]]
    # As the output of a generator the values are plain columns to what follows.  Otherwise a filter on all of them is
    # rewritten in terms of each, which takes the optimizer longer than the job.
    return rows.select(*keys, order, spec.order, SIZE, RANK, F.inline(F.array(F.struct(*values))))
