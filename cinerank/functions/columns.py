"""Column expressions shared across operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters and the space: code points 0 to 32, the set that the
# catalogue loader strips from both ends of every text field.
ASCII_BLANKS = "".join(chr(i) for i in range(33))

# Epoch values at or above this are milliseconds, not seconds.
MILLIS_FROM = 100_000_000_000

# Marker that announces a rating event inside an application log line.
RATING_MARKER = "abc:"


def trim_ascii(col: Column) -> Column:
    """Strip code points 0..32 from both ends; inner characters stay."""
    return F.trim(col, F.lit(ASCII_BLANKS))


def epoch_seconds(col: Column) -> Column:
    """Epoch seconds, reading values of 10^11 or more as milliseconds."""
    return F.when(col >= F.lit(MILLIS_FROM), F.floor(col / 1000).cast("bigint")).otherwise(col)


def year_month(seconds: Column) -> Column:
    """Integer ``yyyyMM`` of an epoch-seconds value, in UTC.

    Computed from whole days since the epoch, so it does not depend on the
    session time zone."""
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    return (F.year(day) * 100 + F.month(day)).cast("int")


def request_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    return F.floor(F.unix_micros(ts) / 1_000_000).cast("bigint")


def request_millis(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / 1_000).cast("bigint")


def list_length(num: Column, default: int) -> Column:
    """The wanted list length of a request, ``default`` when not given."""
    return F.coalesce(num, F.lit(default)).cast("int")


def java_string_hash(text: Column) -> Column:
    """The 32-bit string hash used for user ids: fold ``h = 31*h + unit``
    over the UTF-16 code units, modulo 2^32, read as a signed integer."""
    units = F.transform(
        F.regexp_extract_all(F.hex(F.encode(text, "UTF-16BE")), F.lit("(.{4})"), 1),
        lambda u: F.conv(u, 16, 10).cast("bigint"))
    folded = F.aggregate(units, F.lit(0).cast("bigint"),
                         lambda h, u: F.pmod(h * 31 + u, F.lit(4294967296)))
    return F.when(folded >= F.lit(2147483648), folded - F.lit(4294967296)).otherwise(folded)


def shortest_double_text(x: Column) -> Column:
    """Shortest decimal text that reads back to the same double, always with
    a digit after the point and never in exponent form (4.0, 4.5, -1.0)."""
    plain = x.cast("string")
    # Spark prints exponent form outside [1e-3, 1e7), for example 1.234E-5;
    # shift the point of the mantissa digits instead.
    pattern = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(plain, pattern, 1)
    digits = F.concat(F.regexp_extract(plain, pattern, 2), F.regexp_extract(plain, pattern, 3))
    exp = F.regexp_extract(plain, pattern, 4).cast("int")
    frac = F.regexp_replace(F.substring(digits, exp + 2, F.lit(400)), "0+$", "")
    big = F.concat(F.rpad(digits, exp + 1, F.lit("0")), F.lit("."),
                   F.when(frac == "", F.lit("0")).otherwise(frac))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1),
                     F.regexp_replace(digits, "0+$", ""))
    shifted = F.concat(sign, F.when(exp >= 0, big).otherwise(small))
    return F.when(plain.contains("E"), shifted).otherwise(plain)


def fixed6_text(x: Column) -> Column:
    """Number with exactly six decimals, half away from zero, no exponent."""
    return F.format_string("%.6f", F.round(x, 6))


def payload_after_marker(value: Column, marker: str = RATING_MARKER) -> Column:
    """Text after the first marker, up to the second marker or the line end."""
    return F.split_part(value, F.lit(marker), F.lit(2))
