"""Hand-worked cases: features, metrics, splits and dirty inputs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ratecast.functions.calendar import cycle_bucket, synthetic_date, weekday_from_pos
from ratecast.functions.cells import is_missing, parse_rate
from ratecast.operators import features as ft
from ratecast.operators import metrics as mx
from ratecast.operators.scaling import fit_stats
from ratecast.operators.splits import RANK, SIZE, expanding_folds, holdout_role, in_tail, ranked

USD = [10, 11, 13, 12, 12, 15, 14, 16, 16, 18, 17]


def _series(spark, values, feed=1):
    rows = [(feed, i, i, float(v), float(v) + 1, float(v) + 2) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "feed_id long, seq long, pos long, USD_RUB double, EUR_RUB double, GBP_RUB double")
    dow = weekday_from_pos(F.col("pos"))
    return df.withColumns(
        {"date": synthetic_date(F.col("pos")), "day_of_week": dow, "is_weekend": (dow >= 5).cast("int")}
    )


def test_feature_rows_match_worked_series(spark):
    out = {r.pos: r for r in ft.feature_rows(_series(spark, USD)).collect()}
    assert sorted(out) == [7, 8, 9, 10]
    want = {
        7: (2, 0, 14, 15, 12, 13, 10, 13.666667, 13.2, 12.428571, 2, 4),
        8: (3, 1, 16, 14, 15, 12, 11, 15, 13.8, 13.285714, 0, 1),
        9: (4, 0, 16, 16, 14, 12, 13, 15.333333, 14.6, 14, 2, 4),
        10: (5, 0, 18, 16, 16, 15, 12, 16.666667, 15.8, 14.714286, -1, 1),
    }
    for pos, w in want.items():
        r = out[pos]
        got = (r.day_of_week, r.USD_RUB_target, r.USD_RUB_lag_1, r.USD_RUB_lag_2, r.USD_RUB_lag_3,
               r.USD_RUB_lag_5, r.USD_RUB_lag_7, r.USD_RUB_MA_3, r.USD_RUB_MA_5, r.USD_RUB_MA_7,
               r.USD_RUB_change_1, r.USD_RUB_change_3)
        assert got == pytest.approx(w, abs=1e-6)


def test_short_series_give_no_rows_or_one(spark):
    assert ft.feature_rows(_series(spark, USD[:7])).count() == 0
    rows = ft.feature_rows(_series(spark, USD[:8])).collect()
    assert len(rows) == 1 and rows[0].USD_RUB_target == 0


def test_blocked_windows_equal_plain_windows(spark):
    values = [((i * 37) % 23) + (i % 5) * 0.5 for i in range(200)]
    df = _series(spark, values)
    plain = {r.pos: r for r in ft.feature_rows(df, block_rows=1 << 20).collect()}
    for block in (8, 9, 13, 64):
        blocked = {r.pos: r for r in ft.feature_rows(df.repartition(7), block_rows=block).collect()}
        assert blocked == plain


def test_later_edit_leaves_earlier_rows(spark):
    base = {r.pos: r for r in ft.feature_rows(_series(spark, USD)).collect()}
    edited = {r.pos: r for r in ft.feature_rows(_series(spark, USD[:-1] + [99])).collect()}
    for pos in (7, 8):
        assert base[pos] == edited[pos]


def test_series_do_not_leak(spark):
    a = _series(spark, USD, feed=1)
    b = _series(spark, [v * 3 for v in USD], feed=2)
    both = {(r.feed_id, r.pos): r for r in ft.feature_rows(a.unionByName(b), block_rows=9).collect()}
    alone = {(r.feed_id, r.pos): r for r in ft.feature_rows(a, block_rows=9).collect()}
    for k, v in alone.items():
        assert both[k] == v


METRIC_ROWS = [(1, 0.9), (1, 0.8), (1, 0.7), (0, 0.6), (1, 0.6), (0, 0.55), (1, 0.5), (0, 0.3), (0, 0.2)]


def _scored(spark, rows=METRIC_ROWS):
    df = spark.createDataFrame(rows, "label int, score double")
    return df.withColumns({"prediction": mx.predicted_class(F.col("score")), "g": F.lit(1)})


def test_confusion_and_rates(spark):
    r = mx.rates(mx.confusion(_scored(spark), ["g"])).first()
    assert (r.tn, r.fp, r.fn, r.tp) == (2, 2, 1, 4)
    assert r.accuracy == pytest.approx(6 / 9)
    assert (r.precision, r.recall, r.f1) == pytest.approx((4 / 6, 0.8, 8 / 11))


def test_auc_and_roc_points(spark):
    assert mx.roc_auc(_scored(spark), ["g"]).first().roc_auc == pytest.approx(0.875)
    pts = sorted(mx.roc_points(_scored(spark), ["g"]).collect(), key=lambda r: r.point)
    got = [(round(p.fpr, 6), round(p.tpr, 6)) for p in pts]
    assert got == [(0, 0), (0, 0.2), (0, 0.6), (0.25, 0.8), (0.5, 0.8), (0.5, 1), (1, 1)]
    assert pts[0].threshold is None


def test_classification_report(spark):
    cm = mx.confusion(_scored(spark), ["g"])
    rep = mx.classification_report(cm, ["g"]).first().classification_report
    assert (rep["0"].precision, rep["0"].recall, rep["0"]["f1-score"], rep["0"].support) == pytest.approx(
        (0.666667, 0.5, 0.571429, 4), abs=1e-6)
    assert (rep["1"].precision, rep["1"].recall, rep["1"]["f1-score"], rep["1"].support) == pytest.approx(
        (0.666667, 0.8, 0.727273, 5), abs=1e-6)
    assert (rep["macro avg"].recall, rep["macro avg"]["f1-score"]) == pytest.approx((0.65, 0.649351), abs=1e-6)
    assert rep["weighted avg"]["f1-score"] == pytest.approx(0.658009, abs=1e-6)


def test_one_class_gives_null_auc_and_zero_precision(spark):
    one = _scored(spark, [(1, 0.2), (1, 0.3)])
    assert mx.roc_auc(one, ["g"]).first().roc_auc is None
    assert mx.rates(mx.confusion(one, ["g"])).first().precision == 0.0
    assert mx.roc_points(one, ["g"]).count() == 0


def test_auc_matches_pair_count_with_ties(spark):
    rows = [(i % 2, round((i * 7919 % 97) / 97, 2)) for i in range(300)]
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert mx.roc_auc(_scored(spark, rows), ["g"]).first().roc_auc == pytest.approx(want)
    approx = mx.approx_roc_auc(_scored(spark, rows), ["g"]).first().roc_auc
    assert abs(approx - want) <= 0.005


def test_splits_for_93_rows(spark):
    df = spark.createDataFrame([(1, i) for i in range(93)], "feed_id long, pos long")
    r = ranked(df).withColumns(
        {"role": holdout_role(F.col(RANK), F.col(SIZE)), "tail": in_tail(F.col(RANK), F.col(SIZE))}
    )
    rows = r.collect()
    assert sum(x.role == "train" for x in rows) == 74
    assert sum(x.role == "test" for x in rows) == 19
    assert sum(x.tail for x in rows) == 18
    folds = expanding_folds(ranked(df)).collect()
    starts = sorted({k: min(x.pos for x in folds if x.fold == k and x.role == "test") for k in range(5)}.values())
    assert starts == [18, 33, 48, 63, 78]
    for k in range(5):
        test = [x.pos for x in folds if x.fold == k and x.role == "test"]
        train = [x.pos for x in folds if x.fold == k and x.role == "train"]
        assert len(test) == 15 and max(train) < min(test)


@pytest.mark.parametrize(
    "text, value",
    [("90,5", 90.5), (" 90.50 ", 90.5), ("\t7\t", 7.0), ("inf", math.inf), ("-Infinity", -math.inf),
     ("+INF", math.inf), ("1e3", 1000.0), (".5", 0.5), ("abc", None), ("1.234,5", None), ("1.5d", None),
     ("90..5", None), ("-", None), ("1,2,3", None), ("١٢", None)],
)
def test_rate_parsing(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(parse_rate(F.col("t")).alias("v")).first().v
    assert got == value


@pytest.mark.parametrize("text, missing", [(None, True), ("", True), ("  ", True), (" NA ", True),
                                           ("N/A", True), ("#N/A", True), ("Null", False), ("NONE", False),
                                           ("abc", False), ("nan", True), ("NAN", False)])
def test_missing_tokens(spark, text, missing):
    got = spark.createDataFrame([(text,)], "t string").select(is_missing(F.col("t")).alias("m")).first().m
    assert got == missing


def test_day_part_buckets(spark):
    src = [0, 6, 7, 12, 13, 18, 19, 23, 24]
    df = spark.createDataFrame([(s,) for s in src], "s long")
    got = [r.b for r in df.select(cycle_bucket(F.col("s")).alias("b")).collect()]
    assert got == ["Night", "Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night"]


def test_constant_column_gets_scale_one(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([3.0, 5.0],)], "features array<double>")
    stats = fit_stats(df, ["a", "b"])
    assert stats.center == (2.0, 5.0) and stats.scale == (1.0, 1.0)
