"""Raw delimited files read by their path, however large they are.

Spark cuts a large file into splits and reads them in parallel, so a line does not know its
number.  Here every line keeps the start of its split and its order in it.  The lines of
each split are counted, the counts are summed in file order, and each line is numbered within its
own split (``operators/ordinals.py``).  No file has to fit in a row or a task.

The charset is a property of the whole file and follows the rules of ``rate_files``, from byte
counts summed over its lines.  Spark skips a byte-order mark, so such a file counts as plain UTF-8.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.operators.ordinals import BUCKET
from ratecast.session import fresh_dir
from ratecast.sources import rate_files as rf


def _landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Non-empty lines as bytes: file, split start, and ``line``, ascending within a split."""
    split = F.col("_metadata.file_block_start").alias(BUCKET)
    raw = spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_path").alias("file"), split, "value")
    lines = raw.where(rf.without_return(F.col("value")) != "").select(
        "file", BUCKET, F.monotonically_increasing_id().alias("line"), F.col("value").cast("binary").alias("content")
    )
    # Written once: the numbers of the lines hold for one reading of the files.
    staged = fresh_dir(spark, "file-lines")
    lines.write.parquet(staged)
    return spark.read.schema(lines.schema).parquet(staged)


def _described_files(lines: DataFrame) -> DataFrame:
    """Per file: its charset, header, conformed columns, and the number of its header line."""
    content = F.col("content")
    valid, high, isolated = rf.byte_profile(content)
    files = lines.groupBy("file").agg(
        F.min(F.struct(BUCKET, "line", "content")).alias("first"),
        F.bool_and(valid).alias("valid"),
        F.sum(high).alias("high"),
        F.sum(isolated).alias("isolated"),
        F.bool_or(rf.has_undefined_1251(content)).alias("undefined"),
    )
    charset, _ = rf.charset_of_profile(F.lit(False), F.col("valid"), F.col("high"), F.col("isolated"))
    used = F.when((charset == "windows-1251") & F.col("undefined"), F.lit("iso-8859-1")).otherwise(charset)
    first = files.withColumn("charset_used", used).withColumn("_head", rf.decode_expr(F.col("first.content"), F.col("charset_used"))[1])
    parsed = first.select(
        "file", "charset_used", F.col("first.line").alias("header_line"),
        rf.header_names(rf.split_cells(rf.without_return(F.col("_head")))).alias("header"),
        F.lit(None).cast("array<array<string>>").alias("rows"),
    )
    return rf.conformed(parsed).drop("rows", "cells")


def delimited_lines(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of the delimited files below ``path``, split into ``cells``.

    Adds the file's ``header``, ``packed``, ``status`` and conformed ``columns``.  Lines are in
    file order by (split start, ``line``).  Empty files give no rows.
    """
    lines = _landed_lines(spark, path)
    # Joined by split, so that the lines of one large file don't meet in one task.
    splits = lines.select("file", BUCKET).distinct().join(_described_files(lines), "file")
    data = lines.join(splits, ["file", BUCKET]).where(F.col("line") != F.col("header_line"))
    text = rf.decode_expr(F.col("content"), F.col("charset_used"))[1]
    return data.withColumn("_text", text).withColumn("cells", rf.split_cells(rf.without_return(F.col("_text")))).drop(
        "_text", "content", "header_line"
    )
