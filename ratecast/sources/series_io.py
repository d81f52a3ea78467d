"""Processed rate series as delimited text: write and read back exactly.

UTF-8, comma-separated, one header line, no index column.  Quotes are doubled
inside quoted fields, line ends inside fields are allowed when reading, dates
are ``yyyy-MM-dd`` and timestamps ISO 8601 with microseconds and offset, so a
round trip returns the same rows, infinities and null dates included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROCESSED_SCHEMA = (
    "feed_id bigint, seq bigint, src_pos bigint, pos bigint, USD_RUB double, EUR_RUB double, "
    "GBP_RUB double, comment string, obs_ts timestamp, date date, day_of_week int, "
    "is_weekend int, departure_hour_bucket string"
)
_OPTIONS = {
    "header": "true",
    "sep": ",",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "nullValue": "",
    "emptyValue": '""',
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_series(df: DataFrame, path: str) -> None:
    """Write the rows as delimited text, replacing what the folder held."""
    df.write.mode("overwrite").options(**_OPTIONS).option("quoteAll", "false").csv(path)


def read_series(spark: SparkSession, path: str, schema: str = PROCESSED_SCHEMA) -> DataFrame:
    """Read a folder written by ``write_series`` with its declared types."""
    return (
        spark.read.schema(schema)
        .options(**_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
