"""Mixing document sources to target weights.

Every document gets a hash-random key.  Within a source, documents are ranged by
that key, running totals of their words are kept per key range, and the source is
cut where the running total meets its budget exactly.  A budget above the source's
size repeats the whole source first, then cuts one more pass.

What a source takes is described by one short row (whole passes, cut key, words left
at the cut), so applying a mix to the documents moves no text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecast.llm.common import WORD, free_name, stage, word_count

#: Key ranges per source: the top 12 bits of the 64-bit key.
RANGE_SHIFT = 52


def mixing_key(doc_id: Column, text: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), doc_id, text)


def source_targets(totals: DataFrame, cycle: tuple[int, ...], max_passes: float) -> DataFrame:
    """Words each source should contribute, from (source, source_size).

    Sources ordered by code point, null last, weigh ``cycle`` in turn.  Together they
    contribute as many words as all sources hold.  No source gives more than
    ``max_passes`` times its size; what it can't give is shared by weight among the rest.
    The common level L solves sum(min(cap, L * weight)) = all words, which is read off the
    sources in the order in which they reach their caps.  One row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(cycle)))
    weighed = totals.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), turn + 1)
    ).withColumn("cap", F.col("source_size") * F.lit(float(max_passes)))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levelled = weighed.withColumn("full_at", F.col("cap") / F.col("weight")).withColumn(
        "level", left / sharing
    )
    # The first source that stays below its cap has the level; later ones compute lower values.
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return levelled.select(
        "source",
        "source_size",
        F.least(F.col("cap"), F.coalesce(level * F.col("weight"), F.col("cap"))).alias("target"),
    )


def mixing_plan(sizes: DataFrame, cycle: tuple[int, ...], max_passes: float) -> DataFrame:
    """One row per source: its target, whole passes, and where the last pass is cut.

    ``sizes`` has source, size (words) and key.  Rows below ``cut_key`` are taken once
    more than ``passes``; rows at it share ``cut_words`` evenly (several rows only if they
    are repeated documents); rows above it are not.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    targets = stage(
        source_targets(totals, cycle, max_passes)
        .withColumn("passes", whole.cast("long"))
        .withColumn("rest", budget - F.col("passes") * F.col("source_size")),
        "mix-targets",
    )
    ranged = sizes.withColumn("span", F.shiftright("key", RANGE_SHIFT))
    order = Window.partitionBy("source").orderBy("span")
    spans = (
        ranged.groupBy("source", "span")
        .agg(F.sum("size").alias("words"))
        .withColumn("upto", F.sum("words").over(order))
    )
    crossing = _same_source(spans, targets.select("source", "rest")).where(
        (F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("words") < F.col("rest"))
    )
    # One range per source holds its cut, so only a 4096th of the keys is sorted.
    crossing = stage(
        crossing.select("source", "span", "rest", (F.col("upto") - F.col("words")).alias("before")),
        "mix-ranges",
    )
    left, right = ranged.alias("a"), crossing.alias("b")
    inside = left.join(
        right,
        F.col("a.source").eqNullSafe(F.col("b.source")) & (F.col("a.span") == F.col("b.span")),
    ).select("a.source", "a.key", "a.size", "b.rest", "b.before")
    by_key = Window.partitionBy("source").orderBy("key")
    cuts = (
        inside.groupBy("source", "key", "rest", "before")
        .agg(F.sum("size").alias("words"), F.count("*").alias("ties"))
        .withColumn("upto", F.col("before") + F.sum("words").over(by_key))
        .where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("words") < F.col("rest")))
        .select(
            "source",
            F.col("key").alias("cut_key"),
            F.floor((F.col("rest") - F.col("upto") + F.col("words")) / F.col("ties")).alias("cut_words"),
        )
    )
    t, c = targets.alias("t"), cuts.alias("c")
    return stage(
        t.join(c, F.col("t.source").eqNullSafe(F.col("c.source")), "left").select(
            "t.source", "source_size", "target", "passes", "cut_key", "cut_words"
        ),
        "mix-plan",
    )


def _same_source(left: DataFrame, right: DataFrame) -> DataFrame:
    a, b = left.alias("a"), right.alias("b")
    joined = a.join(b, F.col("a.source").eqNullSafe(F.col("b.source")))
    return joined.select("a.*", *[f"b.{c}" for c in right.columns if c != "source"])


def mix_sizes(
    docs: DataFrame, cycle: tuple[int, ...] = (1, 2, 3), max_passes: float = 3.0, seed: int = 17
) -> DataFrame:
    """Words that a mix takes of every document.

    Returns doc_id, size, source_size, target and taken, one row per input row.  A null
    source is a source of its own; null and empty texts have size 0 and take 0; repeated
    rows share a cut evenly; an empty table gives an empty result.  Other columns of
    ``docs`` are ignored.
    """
    sizes = stage(
        docs.select(
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            mixing_key(F.col("doc_id"), F.col("text"), seed).alias("key"),
        ),
        "mix-sizes",
    )
    plan = mixing_plan(sizes, cycle, max_passes)
    extra = (
        F.when(F.col("key") < F.col("cut_key"), F.col("size"))
        .when(F.col("key") == F.col("cut_key"), F.least("size", "cut_words"))
        .otherwise(0)
    )
    return _same_source(sizes, plan).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("passes") * F.col("size") + extra).cast("long").alias("taken"),
    )


def mix_documents(
    docs: DataFrame, cycle: tuple[int, ...] = (1, 2, 3), max_passes: float = 3.0, seed: int = 17
) -> DataFrame:
    """The mixed documents themselves, with the columns of ``docs``.

    A document is returned once per pass that takes it.  The one at a source's cut is
    shortened after its last taken word (``n_chars``, where present, follows).  Documents
    without words have nothing to take and leave the mix.  Nulls, ties and
    empty tables behave as in :func:`mix_sizes`.
    """
    key = mixing_key(F.col("doc_id"), F.col("text"), seed)
    sizes = stage(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key")),
        "mix-sizes",
    )
    plan = mixing_plan(sizes, cycle, max_passes)
    names = {c: free_name(docs, f"mix_{c}") for c in ("source", "passes", "cut_key", "cut_words", "key", "copy")}
    plan = plan.select(*[F.col(c).alias(names[c]) for c in ("source", "passes", "cut_key", "cut_words")])
    joined = docs.withColumn(names["key"], key).join(
        plan, F.col("source").eqNullSafe(F.col(names["source"]))
    )
    at_cut = F.coalesce(F.col(names["key"]) == F.col(names["cut_key"]), F.lit(False))
    below = F.coalesce(F.col(names["key"]) < F.col(names["cut_key"]), F.lit(False))
    partial = at_cut & (F.col(names["cut_words"]) > 0)
    copies = F.col(names["passes"]) + F.when(below | partial, 1).otherwise(0)
    rows = joined.where(F.col("text").rlike(WORD) & (copies > 0)).withColumn(
        names["copy"], F.explode(F.sequence(F.lit(1), copies.cast("int")))
    )
    words = F.regexp_extract_all("text", F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"), F.lit(1))
    shortened = partial & (F.col(names["copy"]) > F.col(names["passes"]))
    text = F.when(
        shortened, F.array_join(F.slice(words, F.lit(1), F.col(names["cut_words"]).cast("int")), "")
    ).otherwise(F.col("text"))
    rows = rows.withColumn("text", text)
    if "n_chars" in docs.columns:
        rows = rows.withColumn(
            "n_chars", F.when(shortened, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
        )
    return rows.select(*docs.columns)
