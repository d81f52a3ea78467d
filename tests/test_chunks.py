"""Feature rows derived from chunks of a series, against those that windows give."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratecast.operators import chunks as ch
from ratecast.operators import features as ft
from ratecast.operators.ordinals import BUCKET, integer_bucket
from ratecast.plans import feature_queries as fq

SPEC = ft.DEFAULT_SPEC


@pytest.mark.parametrize("sent", [1 << 17, 0])
def test_chunks_give_the_rows_of_windows(spark, scratch_dir, monkeypatch, sent):
    """Chunks of 1 to 10 rows, gaps in seq, a feed that is too short, and infinite rates."""
    monkeypatch.setattr(ch, "SENT_ENDS", sent)
    monkeypatch.setattr(ch, "SENT_RANKS", sent)
    rate = {(1, 33): float("inf"), (1, 35): float("inf"), (1, 36): float("-inf"), (2, 20): float("inf")}
    rows, n = [], {1: 90, 2: 31, 3: 5}
    for feed, size in n.items():
        for pos in range(size):
            usd = rate.get((feed, pos), 60 + (pos * 37 + feed) % 11 / 7)
            rows.append((feed, pos * (1 if pos < 40 else 4), pos, usd, usd + 9.1, 80 - pos % 5 / 3, 0, 0))
    series = spark.createDataFrame(rows, "feed_id long, seq long, pos long, USD_RUB double, EUR_RUB double, GBP_RUB double, day_of_week int, is_weekend int")
    expected = {(r.feed_id, r.seq): r.asDict() for r in ft.feature_rows(series, passthrough=("seq",)).collect()}
    lines = series.select("feed_id", integer_bucket(F.col("seq"), 10).alias(BUCKET), "seq", *SPEC.values)
    written = ch.write_chunks(lines, f"{scratch_dir}/chunks", SPEC)
    got = {(r.feed_id, r.seq): r.asDict() for r in ch.ranked_chunk_features(written, scratch_dir, SPEC).collect()}
    assert got.keys() == expected.keys() and len(got) < sum(s - 7 for s in (90, 31))
    for feed in n:
        mine = sorted(k for k in got if k[0] == feed)
        assert [got[k]["_rank"] for k in mine] == list(range(len(mine)))
        assert all(got[k]["_n"] == len(mine) for k in mine)
    for key, row in got.items():
        assert all(row[c] == expected[key][c] for c in ("pos", *SPEC.values, SPEC.label, *SPEC.derived_names))


def test_no_derived_column_is_stored(spark, small_dir):
    plan = fq.ranked_features(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not any("USD_RUB_MA_7" in line for line in plan.splitlines() if "FileScan" in line)
