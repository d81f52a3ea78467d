"""One bad cell, file or request must not fail a job or change its neighbours."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ratecast.functions.cells import parse_rate
from ratecast.sources.series_io import read_series, write_series

NAMES = ["USD_RUB", "is_weekend"]


def test_numbers_followed_by_line_separators(spark):
    # Deliberately odd cells for the test.
    cells = ["1.5\u2028", "inf\u2028", "2,5\u0085", " 2,5 ", "-INF"]
    got = [r[0] for r in spark.createDataFrame([(c,) for c in cells], "c string").select(parse_rate(F.col("c"))).collect()]
    assert got == [None, None, None, 2.5, float("-inf")]


def test_series_keep_blanks_in_comments(spark, scratch_dir):
    rows = [(1, "  both  "), (3, None), (4, "\ttab")]
    df = spark.createDataFrame(rows, "id int, comment string")
    write_series(df, f"{scratch_dir}/series")
    assert sorted(tuple(r) for r in read_series(spark, f"{scratch_dir}/series", "id int, comment string").collect()) == rows
