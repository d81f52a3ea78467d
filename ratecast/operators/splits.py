"""Time-ordered splits per series: holdout, evaluation tail and expanding folds.

Rows are ranked densely within each series by the order column (which must be
integral and unique per series) using the bucketed running count, and the
series sizes come with the bucket offsets, so no step sorts a whole series in one
task or shuffles rows by the series alone.  Fractions use integer arithmetic: ``floor(0.8 n)`` is ``4 n div 5``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.operators.ordinals import dense_ordinal

RANK = "_rank"
SIZE = "_n"


def ranked(df: DataFrame, keys: Sequence[str] = ("feed_id",), order: str = "pos") -> DataFrame:
    """Add ``_rank`` (0-based by ``order``) and ``_n`` (rows in the series)."""
    return dense_ordinal(df, list(keys), order, RANK, size=SIZE)


def holdout_role(rank: Column, n: Column, num: int = 4, den: int = 5) -> Column:
    """``train`` for the first ``floor(num/den n)`` rows, else ``test``."""
    cut = F.floor((n * num) / den)
    return F.when(rank < cut, F.lit("train")).otherwise(F.lit("test"))


def in_tail(rank: Column, n: Column, num: int = 1, den: int = 5) -> Column:
    """True for the last ``floor(num/den n)`` rows."""
    return rank >= n - F.floor((n * num) / den)


def expanding_folds(df_ranked: DataFrame, n_splits: int = 5) -> DataFrame:
    """One row per (row, fold) the row takes part in, with ``fold`` and ``role``.

    With ``t = n div (n_splits + 1)``, fold k tests on ranks ``s .. s + t - 1``
    where ``s = n - (n_splits - k) t`` and trains on every rank below ``s``.
    Series with fewer than ``n_splits + 1`` rows take part in no fold.
    """
    t = F.floor(F.col(SIZE) / (n_splits + 1))
    staged = df_ranked.where(F.col(SIZE) >= n_splits + 1).withColumn(
        "fold", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1)))
    )
    s = F.col(SIZE) - (F.lit(n_splits) - F.col("fold")) * t
    role = (
        F.when(F.col(RANK) < s, F.lit("train"))
        .when(F.col(RANK) < s + t, F.lit("test"))
        .otherwise(F.lit(None).cast("string"))
    )
    out = staged.withColumn("role", role).where(F.col("role").isNotNull())
    return out.withColumn("fold", F.col("fold").cast("int"))
