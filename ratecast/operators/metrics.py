"""Evaluation aggregates over (label, score) rows, per any grouping keys.

* confusion counts and the rates derived from them, in one aggregate;
* exact ROC AUC: rows are counted per (keys, score) first, so ties collapse
  and the aggregate combines map-side; the distinct scores are then sorted in
  ranges, and each range is summed up where it is sorted;
* ROC points with collinear inner points removed, from a running count of the
  classes over range buckets of bounded size;
* an approximate AUC from per-group score quantiles, which needs no sort;
* the per-class classification report.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from ratecast.operators.features import FeatureSpec, windowed
from ratecast.operators.ordinals import BUCKET, dense_ordinal, range_bucket, running_totals

DEC = "decimal(38,0)"


def predicted_class(score: Column, threshold: float = 0.5) -> Column:
    """1 when the score is strictly above the threshold; NaN gives 0."""
    return F.when(~F.isnan(score) & (score > F.lit(threshold)), 1).otherwise(0)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion(df: DataFrame, keys: Sequence[str], label: str = "label", pred: str = "prediction") -> DataFrame:
    """n, tn, fp, fn, tp per key group, zeros included."""
    y, p = F.col(label), F.col(pred)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def rates(cm: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and f1 to confusion counts."""
    tp, tn, fp, fn, n = (F.col(c) for c in ("tp", "tn", "fp", "fn", "n"))
    return cm.withColumns(
        {
            "accuracy": ratio(tp + tn, n),
            "precision": ratio(tp, tp + fp),
            "recall": ratio(tp, tp + fn),
            "f1": ratio(2 * tp, 2 * tp + fp + fn),
        }
    )


def score_counts(df: DataFrame, keys: Sequence[str], label: str, score: str) -> DataFrame:
    """Negatives ``n0`` and positives ``n1`` per (keys, score)."""
    y = F.col(label)
    return df.groupBy(*keys, F.col(score).alias("score")).agg(
        F.count_if(y == 0).alias("n0"), F.count_if(y == 1).alias("n1")
    )


def _cumulative_negatives(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Running counts by ascending score and their totals per key group.

    Adds ``cum0`` and ``cum1`` (negatives and positives with a score at most this one),
    ``asc`` (1-based rank), and the totals ``tot0``, ``tot1`` and ``m``.
    """
    bucketed = range_bucket(counts, [*keys, "score"])
    return running_totals(
        bucketed, keys, [F.col("score")], {"cum0": F.col("n0"), "cum1": F.col("n1"), "asc": F.lit(1)},
        sums={"cum0": "tot0", "cum1": "tot1", "asc": "m"},
    ).drop(BUCKET)


def roc_auc(df: DataFrame, keys: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """n0, n1 and the exact AUC per key group; ties count one half, null with one class."""
    return auc_from_counts(score_counts(df, keys, label, score), keys)


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over stretches of rows that are sorted by keys and score: keys, n0, n1, place and twice.

    ``twice`` is twice the pairs won within the stretch plus its ties, and ``place`` puts the stretches in order.
    """
    place = TaskContext.get().partitionId() << 32
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.columns[:-2]
        n0, n1 = (c.to_numpy() for c in batch.columns[-2:])
        if 2 * int(n0.sum()) * int(n1.sum()) >= 1 << 63:
            n0, n1 = n0.astype(object), n1.astype(object)
        codes = np.stack([k.dictionary_encode().indices.to_numpy() for k in keys])
        starts = np.flatnonzero(np.append(True, (codes[:, 1:] != codes[:, :-1]).any(axis=0)))
        upto = np.cumsum(n0)
        earlier = np.repeat((upto - n0)[starts], np.diff(np.append(starts, batch.num_rows)))
        sums = [np.add.reduceat(c, starts).tolist() for c in (n0, n1, n1 * (2 * (upto - earlier) - n0))]
        places = pa.array(range(place, place + starts.size), pa.int64())
        twice = pa.array(map(Decimal, sums[2]), pa.decimal128(38, 0))
        place += starts.size
        yield pa.RecordBatch.from_arrays(
            [*[k.take(pa.array(starts)) for k in keys], pa.array(sums[0], pa.int64()), pa.array(sums[1], pa.int64()), places, twice],
            [*batch.schema.names, "place", "twice"],
        )


def auc_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact AUC from per-(keys, score) class counts ``n0`` and ``n1``; keys must not be null."""
    keys = list(keys)
    ranges = counts.dropna(subset=keys).repartitionByRange(*keys, "score").sortWithinPartitions(*keys, "score").select(*keys, "n0", "n1")
    sums = [StructField("place", LongType()), StructField("twice", DecimalType(38, 0))]
    schema = StructType([*ranges.schema.fields, *sums])
    # A score's negatives are those below it in its own stretch and all of the stretches before.
    before = F.sum("n0").over(Window.partitionBy(*keys).orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    won = F.col("twice") + (2 * F.col("n1").cast(DEC) * F.coalesce(before, F.lit(0)).cast(DEC)).cast(DEC)
    agg = ranges.mapInArrow(_pair_sums, schema).withColumn("_twice", won.cast(DEC)).groupBy(*keys).agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), F.sum("_twice").alias("_twice")
    )
    den = 2 * F.col("n0").cast("double") * F.col("n1").cast("double")
    auc = F.when((F.col("n0") > 0) & (F.col("n1") > 0), F.col("_twice").cast("double") / den)
    return agg.select(*keys, "n0", "n1", auc.alias("roc_auc"))


def roc_points(df: DataFrame, keys: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """ROC points per key group with both classes, thresholds descending.

    fp and tp count rows with a score at least the threshold.  Inner points
    whose fp and tp both have zero second difference are dropped, and (0, 0)
    with a null threshold comes first; ``point`` numbers what is kept from 0.
    """
    keys = list(keys)
    cum = _cumulative_negatives(score_counts(df, keys, label, score), keys)
    pts = cum.where((F.col("tot0") > 0) & (F.col("tot1") > 0)).select(
        *keys,
        F.col("score").alias("threshold"),
        (F.col("m") - F.col("asc")).alias("i"),
        (F.col("tot0") - F.col("cum0") + F.col("n0")).alias("fp"),
        (F.col("tot1") - F.col("cum1") + F.col("n1")).alias("tp"),
        "tot0", "tot1", "m",
    )
    neighbours = {"prev": F.lag, "next": F.lead}
    linked = windowed(
        pts,
        lambda w: {f"{c}_{n}": f(c, 1).over(w) for n, f in neighbours.items() for c in ("fp", "tp")},
        FeatureSpec(keys=tuple(keys), order="i", lags=(1,), widths=(), periods=()),
    )
    inner = (F.col("i") > 0) & (F.col("i") < F.col("m") - 1)
    flat = (
        (F.col("fp_next") - 2 * F.col("fp") + F.col("fp_prev") == 0)
        & (F.col("tp_next") - 2 * F.col("tp") + F.col("tp_prev") == 0)
    )
    kept = linked.where(~(inner & flat))
    numbered = dense_ordinal(kept, keys, "i", "point")
    body = numbered.select(
        *keys,
        (F.col("point") + 1).cast("int").alias("point"),
        F.col("threshold").cast("double"),
        (F.col("fp") / F.col("tot0")).alias("fpr"),
        (F.col("tp") / F.col("tot1")).alias("tpr"),
    )
    # The highest score of a group is point 0, so each group has one such row.
    origin = pts.where(F.col("i") == 0).select(
        *keys, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"),
    )
    return origin.unionByName(body)


def approx_roc_auc(
    df: DataFrame,
    keys: Sequence[str],
    label: str = "label",
    score: str = "score",
    max_error: float = 0.005,
    accuracy: int = 100_000,
) -> DataFrame:
    """AUC within ``max_error`` of the exact value, from two aggregations and no sort.

    Cut points are quantiles of the positives' scores per group, spaced so
    that an open interval between two cut points holds under ``2 max_error``
    of the positives (rank error included).  Scores equal to a cut point keep
    a bin of their own, so heavy ties stay exact.  Counting every pair inside
    an open bin as half a win errs by at most half that bin's share of
    positives, hence by less than ``max_error``.
    """
    keys = list(keys)
    step = 2 * max_error - 2.0 / accuracy
    n_cuts = int(1.0 / step) + 1
    probs = [min(1.0, (j + 1) / n_cuts) for j in range(n_cuts)]
    y = F.col(label)
    s = F.col(score).cast("double")
    cuts = df.where(y == 1).groupBy(*keys).agg(
        F.percentile_approx(s, probs, accuracy).alias("_cuts")
    )
    tagged = df.join(cuts, on=keys, how="left").withColumn("_s", s)
    below = F.size(F.filter(F.coalesce(F.col("_cuts"), F.array()), lambda c: c < F.col("_s")))
    on_cut = F.exists(F.coalesce(F.col("_cuts"), F.array()), lambda c: c == F.col("_s"))
    binned = tagged.withColumn("_bin", (2 * below + F.when(on_cut, 1).otherwise(0)).cast("double"))
    counts = binned.groupBy(*keys, F.col("_bin").alias("score")).agg(
        F.count_if(y == 0).alias("n0"), F.count_if(y == 1).alias("n1")
    )
    w = Window.partitionBy(*keys).orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("cum0", F.sum("n0").over(w))
    twice = F.col("n1").cast(DEC) * (2 * F.col("cum0") - F.col("n0")).cast(DEC)
    agg = cum.groupBy(*keys).agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), F.sum(twice).alias("_twice")
    )
    den = 2 * F.col("n0").cast("double") * F.col("n1").cast("double")
    auc = F.when((F.col("n0") > 0) & (F.col("n1") > 0), F.col("_twice").cast("double") / den)
    return agg.select(*keys, "n0", "n1", auc.alias("roc_auc"))


def confusion_from_counts(counts: DataFrame, keys: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """n, tn, fp, fn, tp from per-(keys, score) class counts."""
    pos = predicted_class(F.col("score"), threshold) == 1
    return counts.groupBy(*keys).agg(
        (F.sum("n0") + F.sum("n1")).alias("n"),
        F.sum(F.when(~pos, F.col("n0")).otherwise(0)).alias("tn"),
        F.sum(F.when(pos, F.col("n0")).otherwise(0)).alias("fp"),
        F.sum(F.when(~pos, F.col("n1")).otherwise(0)).alias("fn"),
        F.sum(F.when(pos, F.col("n1")).otherwise(0)).alias("tp"),
    )


_REPORT_KEYS = ("0", "1", "macro avg", "weighted avg")


def classification_report(cm: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key group: a map from 0, 1, macro avg and weighted avg to precision, recall, f1-score, support."""
    tp, tn, fp, fn = (F.col(c).cast("long") for c in ("tp", "tn", "fp", "fn"))

    def entry(p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(
            p.alias("precision"), r.alias("recall"), f.alias("f1-score"), s.cast("long").alias("support")
        )

    p1, r1, f1 = ratio(tp, tp + fp), ratio(tp, tp + fn), ratio(2 * tp, 2 * tp + fp + fn)
    p0, r0, f0 = ratio(tn, tn + fn), ratio(tn, tn + fp), ratio(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    macro = entry((p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n)
    weighted = entry(
        ratio(p0 * s0 + p1 * s1, n), ratio(r0 * s0 + r1 * s1, n), ratio(f0 * s0 + f1 * s1, n), n
    )
    report = F.map_from_arrays(
        F.array(*[F.lit(k) for k in _REPORT_KEYS]),
        F.array(entry(p0, r0, f0, s0), entry(p1, r1, f1, s1), macro, weighted),
    )
    return cm.select(*keys, report.alias("classification_report"))
