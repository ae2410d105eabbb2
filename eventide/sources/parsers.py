"""Parsers for raw line formats.

Each parser keeps every input line (``columns`` names the parsed columns a
caller needs, so the rest are neither read nor built): accepted lines carry typed fields, rejected
lines carry NULL fields, ``is_valid = false`` and a short reason in ``error``.
The ingest jobs write the two groups apart (accepted rows and a quarantine).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.strings import MAX_EPOCH_SECONDS, strict_bigint

# Declared layout of a user-behaviour CSV line: four text fields and epoch seconds.
BEHAVIOR_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

# Access-log field positions (0-based, single-space separated): ip, user, time, method, url.
ACCESS_LOG_FIELDS = {"ip": 0, "user_id": 2, "time": 3, "method": 5, "url": 6}
ACCESS_LOG_TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss"
ACCESS_LOG_TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _epoch_seconds(field: Column) -> tuple[Column, Column]:
    """(seconds as bigint or NULL, reason or NULL) for a text field of epoch seconds."""
    secs = strict_bigint(field)
    reason = (
        F.when(field.isNull(), F.lit("missing time"))
        .when(~field.rlike(r"^[+-]?[0-9]+\z"), F.lit("time is not a decimal integer"))
        .when(secs.isNull(), F.lit("time outside bigint"))
        .when(F.abs(secs) > F.lit(MAX_EPOCH_SECONDS), F.lit("time outside timestamp range"))
    )
    return secs, reason


def _finish(
    lines: DataFrame, fields: dict[str, Column], error: Column, extra: list[str] | None = None, columns=None
) -> DataFrame:
    """Select line_no, extra columns, the fields (NULL when rejected), is_valid and error.

    Fields and reason are computed in one projection, where shared pieces such as
    the split are evaluated once per line.  The rows then pass through a
    one-row generator, so filters on the parsed columns (``is_valid``, a field)
    stay above it instead of being rewritten into repeated parsing of the line.
    """
    keep_line = columns is None or "line_no" in columns
    if columns is not None:
        fields = {n: c for n, c in fields.items() if n in columns}
        extra = [c for c in extra or [] if c in columns]
    head = ["line_no"] if keep_line else []
    staged = lines.select(*head, *(extra or []), *[c.alias(f"__f_{n}") for n, c in fields.items()], error.alias("error"))
    cols = [F.col(c) for c in head] + [F.col(c) for c in extra or []]
    cols += [F.when(F.col("error").isNull(), F.col(f"__f_{n}")).alias(n) for n in fields]
    cols += [F.col("error").isNull().alias("is_valid"), F.col("error")]
    return staged.select(F.inline(F.array(F.struct(*cols))))


def _only_separators(col: Column, sep: str) -> Column:
    return col.rlike("^(?:\\Q" + sep + "\\E)*\\z")


def parse_behavior(lines: DataFrame, columns=None) -> DataFrame:
    """User-behaviour CSV lines ``user,item,category,behavior,epoch_seconds`` to typed rows.

    Fields split on ','; empty fields at the end are dropped; at least five must
    remain; the fifth must be a decimal integer; later fields are ignored.  Text
    fields are kept exactly as written.  One bounded split per line: the fifth
    field decides validity, so fields after it need not be split.
    """
    parts = F.split(F.col("value"), ",", 6)
    n = F.size(parts)
    time_field = F.get(parts, 4)
    secs, time_reason = _epoch_seconds(time_field)
    rest_empty = (n == 5) | _only_separators(F.get(parts, 5), ",")
    error = (
        F.when(F.col("value") == "", F.lit("empty line"))
        .when((n < 5) | ((time_field == "") & rest_empty), F.lit("fewer than five fields"))
        .otherwise(time_reason)
    )
    fields = {name: F.get(parts, i) for i, name in enumerate(BEHAVIOR_SCHEMA.fieldNames()[:4])}
    fields["ts"] = F.timestamp_seconds(F.when(time_reason.isNull(), secs))
    return _finish(lines, fields, error, columns=columns)


def parse_access_log(lines: DataFrame, columns=None) -> DataFrame:
    """Web-server log lines ``ip - user dd/MM/yyyy:HH:mm:ss zone method url`` to typed rows.

    Fields split at every single space (a doubled space makes an empty field);
    empty fields at the end are dropped; seven are needed.  The time must match
    the pattern exactly and be a real date and time; it is read as UTC.
    """
    parts = F.split(F.col("value"), " ", 8)
    n = F.size(parts)
    url = F.get(parts, ACCESS_LOG_FIELDS["url"])
    seven = (n >= 7) & ((url != "") | ((n == 8) & ~_only_separators(F.get(parts, 7), " ")))
    raw_time = F.get(parts, ACCESS_LOG_FIELDS["time"])
    shaped = raw_time.rlike(ACCESS_LOG_TIME_SHAPE)
    ts = F.try_to_timestamp(F.concat(raw_time, F.lit(" +0000")), F.lit(ACCESS_LOG_TIME_PATTERN + " xx"))
    error = (
        F.when(F.col("value") == "", F.lit("empty line"))
        .when(~seven, F.lit("fewer than seven fields"))
        .when(~shaped, F.lit("time does not match dd/MM/yyyy:HH:mm:ss"))
        .when(ts.isNull(), F.lit("time is not a real date and time"))
    )
    fields = {
        "ip": F.get(parts, ACCESS_LOG_FIELDS["ip"]),
        "user_id": F.get(parts, ACCESS_LOG_FIELDS["user_id"]),
        "ts": F.when(shaped, ts),
        "method": F.get(parts, ACCESS_LOG_FIELDS["method"]),
        "url": url,
    }
    return _finish(lines, fields, error, columns=columns)


def parse_keyed_times(lines: DataFrame, columns=None) -> DataFrame:
    """Socket-style lines ``<key> <epoch_seconds>`` to (key, ts).

    Fields split at every single space; empty fields at the end are dropped; two
    are needed; the second must be a decimal integer; later fields are ignored.
    """
    parts = F.split(F.col("value"), " ", 3)
    n = F.size(parts)
    time_field = F.get(parts, 1)
    secs, time_reason = _epoch_seconds(time_field)
    rest_empty = (n == 2) | _only_separators(F.get(parts, 2), " ")
    error = (
        F.when(F.col("value") == "", F.lit("empty line"))
        .when((n < 2) | ((time_field == "") & rest_empty), F.lit("missing time"))
        .otherwise(time_reason)
    )
    fields = {"key": F.get(parts, 0), "ts": F.timestamp_seconds(F.when(time_reason.isNull(), secs))}
    extra = ["feed"] if "feed" in lines.columns else None
    return _finish(lines, fields, error, extra, columns)


def accepted(parsed: DataFrame) -> DataFrame:
    """Only the accepted rows, without the validity columns."""
    return parsed.where(F.col("is_valid")).drop("is_valid", "error")
