"""Calendar columns: invented dates, weekday, weekend flag and day-part bucket."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_START = "2020-01-01"
# Day-part buckets over a 24-step cycle, right-closed: upper edge and label.
DAY_PARTS = ((6, "Night"), (12, "Morning"), (18, "Afternoon"), (23, "Evening"))
DAY_PART_LEVELS = tuple(label for _, label in DAY_PARTS)


def synthetic_date(pos: Column, start: str = DEFAULT_START) -> Column:
    """``start`` plus ``pos`` days; null beyond 9999-12-31."""
    last = F.datediff(F.lit("9999-12-31").cast("date"), F.lit(start).cast("date"))
    return F.when(
        pos <= last, F.date_add(F.lit(start).cast("date"), pos.cast("int"))
    ).otherwise(F.lit(None).cast("date"))


def weekday_from_pos(pos: Column, start: str = DEFAULT_START) -> Column:
    """Weekday (Monday 0) of the invented date ``start + pos`` without building it.

    Stays defined past year 9999, where the date itself is null.
    """
    base = F.weekday(F.lit(start).cast("date"))
    return F.pmod(pos + base, F.lit(7)).cast("int")


def day_of_week(d: Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(d).cast("int")


def is_weekend_from_weekday(dow: Column) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return (dow >= 5).cast("int")


def cycle_bucket(src_pos: Column, period: int = 24, parts=DAY_PARTS) -> Column:
    """Day-part label of ``src_pos mod period`` in right-closed bins."""
    h = F.pmod(src_pos, F.lit(period))
    expr = None
    for edge, label in parts:
        expr = F.when(h <= edge, label) if expr is None else expr.when(h <= edge, label)
    return expr.otherwise(F.lit(None).cast("string"))
