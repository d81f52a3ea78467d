"""Direction label and lag, trailing-mean and difference features over series.

``FeatureSpec`` fixes the value columns, the target, the lags, the widths and
the difference periods, and with them the 31 model inputs in model order.

Windows count rows, not time, and never cross a series.  A plain
``Window.partitionBy(series)`` would put a whole series in one task, so the
rows are cut into *blocks* of ``block_rows`` consecutive positions.  Each block
also receives copies of the ``lookback`` rows before it and of the first row
after it (the halo); the windows run per (series, block) and the copies are
dropped afterwards.  Every window partition then holds at most
``block_rows + lookback + 1`` rows, whatever the length of the series, at the
price of one shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 1 << 16


@dataclass(frozen=True)
class FeatureSpec:
    """What to derive and in which order the model sees it."""

    values: tuple[str, ...] = ("USD_RUB", "EUR_RUB", "GBP_RUB")
    target: str = "USD_RUB"
    lags: tuple[int, ...] = (1, 2, 3, 5, 7)
    widths: tuple[int, ...] = (3, 5, 7)
    periods: tuple[int, ...] = (1, 3)
    calendar: tuple[str, ...] = ("day_of_week", "is_weekend")
    keys: tuple[str, ...] = ("feed_id",)
    order: str = "pos"

    @property
    def label(self) -> str:
        return f"{self.target}_target"

    @property
    def lag_names(self) -> list[str]:
        return [f"{v}_lag_{k}" for k in self.lags for v in self.values]

    @property
    def mean_names(self) -> list[str]:
        return [f"{v}_MA_{w}" for w in self.widths for v in self.values]

    @property
    def change_names(self) -> list[str]:
        return [f"{self.target}_change_{k}" for k in self.periods]

    @property
    def derived_names(self) -> list[str]:
        return self.lag_names + self.mean_names + self.change_names

    @property
    def feature_names(self) -> list[str]:
        """The model inputs in model order."""
        return [*self.values, *self.calendar, *self.derived_names]

    @property
    def lookback(self) -> int:
        return max([*self.lags, *self.widths, *self.periods])


DEFAULT_SPEC = FeatureSpec()


def _window(spec: FeatureSpec, extra: tuple[str, ...] = ()) -> Window:
    return Window.partitionBy(*spec.keys, *extra).orderBy(spec.order)


def label_expr(spec: FeatureSpec, w: Window) -> Column:
    """1 if the next row's target is strictly greater; ties and the last row give 0."""
    t = F.col(spec.target)
    return F.coalesce(F.lead(t, 1).over(w) > t, F.lit(False)).cast("int")


def lag_exprs(spec: FeatureSpec, w: Window) -> dict[str, Column]:
    return {f"{v}_lag_{k}": F.lag(F.col(v), k).over(w) for k in spec.lags for v in spec.values}


def mean_exprs(spec: FeatureSpec, w: Window) -> dict[str, Column]:
    """Mean over the up-to-``width`` rows before the current one."""
    return {
        f"{v}_MA_{k}": F.avg(F.col(v)).over(w.rowsBetween(-k, -1))
        for k in spec.widths
        for v in spec.values
    }


def change_exprs(spec: FeatureSpec, w: Window) -> dict[str, Column]:
    t = F.col(spec.target)
    return {f"{spec.target}_change_{k}": t - F.lag(t, k).over(w) for k in spec.periods}


def _with_halo(df: DataFrame, spec: FeatureSpec, block_rows: int) -> DataFrame:
    """Tag rows with their block and add the halo copies (``_halo`` true)."""
    if block_rows <= spec.lookback:
        raise ValueError("block_rows must exceed the lookback")
    pos = F.col(spec.order)
    block = F.floor(pos / F.lit(block_rows)).cast("long")
    offset = pos - block * F.lit(block_rows)
    homes = F.array(
        F.struct(block.alias("b"), F.lit(False).alias("h")),
        F.when(
            offset >= F.lit(block_rows - spec.lookback),
            F.struct((block + 1).alias("b"), F.lit(True).alias("h")),
        ),
        F.when(
            (offset == 0) & (block > 0),
            F.struct((block - 1).alias("b"), F.lit(True).alias("h")),
        ),
    )
    exploded = df.withColumn("_home", F.explode(F.array_compact(homes)))
    return exploded.withColumns(
        {"_block": F.col("_home.b"), "_halo": F.col("_home.h")}
    ).drop("_home")


def windowed(
    df: DataFrame,
    exprs_for,
    spec: FeatureSpec = DEFAULT_SPEC,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add the window columns ``exprs_for(window)`` over blocked series.

    ``df`` needs the key columns and a dense 0-based ``spec.order`` per series.
    """
    staged = _with_halo(df, spec, block_rows)
    w = _window(spec, ("_block",))
    out = staged.withColumns(exprs_for(w))
    return out.where(~F.col("_halo")).drop("_halo", "_block")


def all_feature_exprs(spec: FeatureSpec):
    def build(w: Window) -> dict[str, Column]:
        return {
            spec.label: label_expr(spec, w),
            **lag_exprs(spec, w),
            **mean_exprs(spec, w),
            **change_exprs(spec, w),
        }

    return build


def complete_features(spec: FeatureSpec = DEFAULT_SPEC) -> Column:
    """True when every derived value is present and not NaN."""
    cond = F.lit(True)
    for name in spec.derived_names:
        c = F.col(name)
        cond = cond & c.isNotNull() & ~F.isnan(c)
    return cond


def feature_rows(
    series: DataFrame,
    spec: FeatureSpec = DEFAULT_SPEC,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    passthrough: tuple[str, ...] = ("seq", "date"),
) -> DataFrame:
    """Label and features of every row, trimmed of rows with a missing or NaN feature.

    Returns keys, ``passthrough`` columns, the order column, the calendar
    columns, the values, the label and the derived columns, in that order.
    """
    derived = windowed(series, all_feature_exprs(spec), spec, block_rows)
    kept = derived.where(complete_features(spec))
    head = [*spec.keys, *passthrough[:1], spec.order, *passthrough[1:], *spec.calendar]
    return kept.select(*head, *spec.values, spec.label, *spec.derived_names)
