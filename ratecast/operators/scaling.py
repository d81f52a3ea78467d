"""Standardisation with statistics fitted on training rows only.

The mean and the population standard deviation are computed in
aggregates over an array column of model inputs (partial aggregates combine
map-side); a constant input gets scale 1.  Applying frozen statistics is
plain column arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Inputs per aggregate: Spark compiles only plans of up to 100 columns, and a mean and a deviation keep five.
INPUTS_AT_ONCE = 16


@dataclass(frozen=True)
class ScalerStats:
    names: tuple[str, ...]
    center: tuple[float, ...]
    scale: tuple[float, ...]

    def to_frame(self, spark) -> DataFrame:
        rows = [(i, n, c, s) for i, (n, c, s) in enumerate(zip(self.names, self.center, self.scale))]
        return spark.createDataFrame(rows, "idx int, feature string, mean double, scale double")


def fit_stats_frame(rows: DataFrame, names: Sequence[str], arr: str = "features") -> DataFrame:
    """One row per input index with its name, mean and scale (population std, 1 when 0)."""
    def part(some: range) -> DataFrame:
        aggs = []
        for i in some:
            x = F.col(arr)[i]
            aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
        entries = [
            F.struct(
                F.lit(i).alias("idx"),
                F.lit(names[i]).alias("feature"),
                F.col(f"m{i}").alias("mean"),
                F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale"),
            )
            for i in some
        ]
        return rows.groupBy().agg(*aggs).select(F.explode(F.array(*entries)).alias("e")).select("e.*")

    starts = range(0, len(names), INPUTS_AT_ONCE)
    return reduce(DataFrame.unionAll, [part(range(i, min(i + INPUTS_AT_ONCE, len(names)))) for i in starts])


def fit_stats(rows: DataFrame, names: Sequence[str], arr: str = "features") -> ScalerStats:
    """Fitted statistics, brought to the driver: one number pair per input."""
    got = sorted(fit_stats_frame(rows, names, arr).collect(), key=lambda r: r.idx)
    return ScalerStats(
        tuple(names), tuple(float(r.mean) for r in got), tuple(float(r.scale) for r in got)
    )


def scaled_array(stats: ScalerStats, arr: str = "features") -> Column:
    """``(x_i - center_i) / scale_i`` for an array column in the same order."""
    return F.array(
        *[(F.col(arr)[i] - F.lit(c)) / F.lit(s) for i, (c, s) in enumerate(zip(stats.center, stats.scale))]
    )


def scaled_columns(stats: ScalerStats) -> list[Column]:
    """``(x - center) / scale`` for each named input column, in model order."""
    return [(F.col(n) - F.lit(c)) / F.lit(s) for n, c, s in zip(stats.names, stats.center, stats.scale)]
