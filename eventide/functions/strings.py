"""String expressions with the exact semantics the event formats need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer: optional sign, ASCII digits only.  `\z` is the absolute end of
# input, so a trailing carriage return does not slip through as it would with `$`.
DECIMAL_INTEGER = r"^[+-]?[0-9]+\z"

# Largest magnitude of epoch seconds that still fits a microsecond timestamp.
MAX_EPOCH_SECONDS = 9_223_372_036_854


def _quote(sep: str) -> str:
    return "\\Q" + sep + "\\E"


def java_split(col: Column, sep: str) -> Column:
    """Split on every occurrence of ``sep``, dropping empty fields at the end.

    A string of only separators gives no field; the empty string gives one empty
    field; empty fields at the start or between doubled separators are kept.
    """
    pat = _quote(sep)
    stripped = F.regexp_replace(col, f"(?:{pat})+\\z", "")
    return (
        F.when(col == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pat, -1))
    )


def strict_bigint(col: Column) -> Column:
    """``col`` as a bigint when it is a decimal integer within range, else NULL."""
    return F.when(col.rlike(DECIMAL_INTEGER), col.try_cast("bigint"))


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units: characters outside the BMP count two."""
    return (F.octet_length(F.encode(col, "UTF-16BE")) / F.lit(2)).cast("int")


# SQL function ``string_hash_code(s, factor)``: the 32-bit polynomial string hash
# (h = 31 * h + unit over the UTF-16 code units of s, modulo 2^32), multiplied by
# factor modulo 2^32 and read as a signed 32-bit integer.  It walks code points;
# one above U+FFFF contributes its two surrogate units (0xD800 + high ten bits,
# then 0xDC00 + low ten bits).
STRING_HASH_CODE_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION string_hash_code(s STRING, factor BIGINT)
RETURNS INT
RETURN CASE WHEN s IS NULL THEN NULL WHEN s = '' THEN 0 ELSE aggregate(
  transform(sequence(1, char_length(s)), i -> ascii(substr(s, i, 1))),
  CAST(0 AS BIGINT),
  (h, c) -> CASE WHEN c < 65536 THEN pmod(h * 31 + c, 4294967296)
                 ELSE pmod(pmod(h * 31 + 55296 + ((c - 65536) div 1024), 4294967296) * 31
                           + 56320 + pmod(c - 65536, 1024), 4294967296) END,
  h -> CAST(CASE WHEN pmod(h * factor, 4294967296) >= 2147483648
                 THEN pmod(h * factor, 4294967296) - 4294967296
                 ELSE pmod(h * factor, 4294967296) END AS INT)) END
"""


def register_string_hash_code(spark) -> str:
    """Register ``string_hash_code(s, factor)`` for use in SQL; returns its name."""
    spark.sql(STRING_HASH_CODE_SQL)
    return "string_hash_code"


def string_hash_code(col: Column, factor: Column | int = 1) -> Column:
    """Column form of the registered SQL function (register it first)."""
    if isinstance(factor, int):
        factor = F.lit(factor)
    return F.call_function("string_hash_code", col, factor.cast("bigint"))
