"""Column functions for raw rate text: missing-value tokens and number parsing.

All of them are native Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "no value" once white space is trimmed; case as listed.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "None", "#N/A")

# A decimal number: optional sign, ASCII digits with an optional fraction (or a
# fraction alone), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An infinity in any letter case, with an optional sign.
INFINITY_PATTERN = r"^[+-]?(?i)(inf|infinity)\z"


def strip_ws(c: Column) -> Column:
    """Trim leading and trailing white space (blanks, tabs, line ends)."""
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def is_missing(c: Column) -> Column:
    """True when a cell is null or, trimmed, one of the missing-value tokens."""
    return c.isNull() | strip_ws(c).isin(*MISSING_TOKENS)


def rate_text(c: Column) -> Column:
    """Rate text with every comma made a point and white space trimmed."""
    return strip_ws(F.translate(c, ",", "."))


def parse_rate_text(t: Column) -> Column:
    """The value of text already passed through ``rate_text``, or null."""
    return (
        F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
        .when(
            t.rlike(INFINITY_PATTERN),
            F.when(t.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))),
        )
        .otherwise(F.lit(None).cast("double"))
    )


def missing_trimmed(raw: Column, trimmed: Column) -> Column:
    """``is_missing`` for a cell whose trimmed text is already computed."""
    return raw.isNull() | trimmed.isin(*MISSING_TOKENS)


def parse_rate(c: Column) -> Column:
    """Parse rate text that may use a decimal comma into a double.

    Every comma becomes a point and white space is trimmed.  Decimal numbers
    give their value and infinities an infinity; anything else gives null.
    """
    return parse_rate_text(rate_text(c))


def is_bad_rate(c: Column) -> Column:
    """True when a present cell does not parse as a rate."""
    return ~is_missing(c) & parse_rate(c).isNull()
