"""Scalar column expressions: amount, time, keys and text parsing.

All functions take and return ``Column`` objects built from Spark's built-in
functions, so they stay inside whole-stage code generation and are safe under
ANSI mode (``try_cast``, ``get`` and ``pmod`` instead of raising variants).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlens.functions.vocab import BRAND_RULES

# Transaction time is seconds after this instant (naive, no time zone).
ORIGIN = datetime(2017, 11, 30)
ORIGIN_SQL = "TIMESTAMP_NTZ '2017-11-30 00:00:00'"
# Seconds from 1970-01-01 to ORIGIN.
ORIGIN_EPOCH_SECONDS = int((ORIGIN - datetime(1970, 1, 1)).total_seconds())
SECONDS_PER_DAY = 86400
MISSING_TEXT = "nan"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# ---------------------------------------------------------------- amounts
def log_amount(x: Column | str) -> Column:
    """Natural log; NULL for zero, negative or NULL amounts."""
    x = _c(x)
    return F.when(x > 0, F.log(x))


def cents(x: Column | str) -> Column:
    """Fractional part of the amount in single precision."""
    x = _c(x)
    return (x - F.floor(x)).cast("float")


def thousandths(x: Column | str) -> Column:
    """First three decimals of the amount as an integer, in double precision."""
    x = _c(x)
    return F.floor((x - F.floor(x)) * 1000).cast("int")


def decimal_places(x: Column | str) -> Column:
    """Digits after the point in the shortest decimal text of ``x`` (at least 1).

    Spark prints very large and very small doubles in exponent form
    (``1.5E-4``); the plain-text digit count is then the mantissa's fraction
    digits minus the exponent.
    """
    text = _c(x).cast("string")
    upper = F.upper(text)
    mantissa = F.substring_index(upper, "E", 1)
    exponent = F.when(upper.contains("E"), F.substring_index(upper, "E", -1).cast("int")).otherwise(F.lit(0))
    frac = F.substring_index(mantissa, ".", -1)
    frac_digits = F.when(~mantissa.contains("."), F.lit(0)).when(frac == "0", F.lit(0)).otherwise(F.length(frac))
    digits = F.when(upper.contains("E"), frac_digits - exponent).otherwise(F.length(frac))
    return F.when(x_is_null(x), F.lit(None).cast("int")).otherwise(F.greatest(digits, F.lit(1)).cast("int"))


def x_is_null(x: Column | str) -> Column:
    return _c(x).isNull()


# ---------------------------------------------------------------- time
def timestamp_of(t: Column | str) -> Column:
    """Naive timestamp ``ORIGIN + t`` seconds."""
    return F.timestamp_add("SECOND", _c(t), F.expr(ORIGIN_SQL))


def hour_of_day(t: Column | str) -> Column:
    return F.pmod(F.floor(_c(t) / 3600), F.lit(24)).cast("int")


def day_of_week(t: Column | str) -> Column:
    """A seven-day cycle counted from the origin (origin day is 6), not a weekday."""
    return F.pmod(F.floor(_c(t) / SECONDS_PER_DAY - 1), F.lit(7)).cast("int")


def month_index(t: Column | str) -> Column:
    """``(year - 2017) * 12 + month``; the origin month (November 2017) is 11."""
    ts = timestamp_of(t)
    return ((F.year(ts) - 2017) * 12 + F.month(ts)).cast("int")


def unix_seconds(t: Column | str) -> Column:
    return (_c(t) + F.lit(ORIGIN_EPOCH_SECONDS)).cast("int")


def day_index(t: Column | str) -> Column:
    return F.floor(_c(t) / SECONDS_PER_DAY).cast("bigint")


def anchor_day(day: Column | str, age: Column | str) -> Column:
    """``day - age``: a growing age turned into a fixed start day (NULL if age is)."""
    return _c(day) - _c(age)


def differs(a: Column | str, b: Column | str, tol: float = 3) -> Column:
    """1 when ``|a - b| > tol``, else 0 (also 0 when either is missing)."""
    return F.coalesce(F.abs(_c(a) - _c(b)) > tol, F.lit(False)).cast("tinyint")


# ---------------------------------------------------------------- keys
def num_text(col: Column | str, numeric: bool = True) -> Column:
    """Text form of a value for crossed keys: whole numbers without a decimal point."""
    c = _c(col)
    if not numeric:
        return c.cast("string")
    whole = c.try_cast("bigint")
    return F.when(c == F.floor(c), whole.cast("string")).otherwise(c.cast("string"))


def interact(*parts: Column, sep: str = "_") -> Column:
    """Crossed key of already-texted parts; a missing part reads ``nan``, so the key is never NULL."""
    return F.concat_ws(sep, *[F.coalesce(p, F.lit(MISSING_TEXT)) for p in parts])


def auto_text(col: Column | str) -> Column:
    """Text of a value of unknown type: numbers as in ``num_text``, other text unchanged."""
    c = _c(col)
    d = c.try_cast("double")
    whole = d.isNotNull() & (d == F.floor(d)) & d.between(-9.2e18, 9.2e18)
    return F.when(whole, d.cast("bigint").cast("string")).otherwise(c.cast("string"))


def interact_columns(*cols: Column) -> Column:
    """Column operator: cross any columns into one ``_``-joined key (missing parts read ``nan``)."""
    return interact(*[auto_text(c) for c in cols])


# ---------------------------------------------------------------- text parsing
def device_parts(info: Column | str) -> tuple[Column, Column]:
    """Device name and version: ``:`` reads as ``/``; text before and between the first two ``/``."""
    pieces = F.split(F.translate(_c(info), ":", "/"), "/")
    return F.get(pieces, 0), F.get(pieces, 1)


def device_brand(name: Column | str) -> Column:
    """Brand of the first rule whose case-sensitive substring the name contains, else the name."""
    name = _c(name)
    expr = None
    for needle, brand in BRAND_RULES:
        cond = name.contains(needle)
        expr = F.when(cond, F.lit(brand)) if expr is None else expr.when(cond, F.lit(brand))
    return expr.otherwise(name)


def os_parts(os_text: Column | str) -> tuple[Column, Column]:
    """First and second space-separated tokens (``Mac OS X 10_11`` gives ``Mac``, ``OS``)."""
    pieces = F.split(_c(os_text), " ")
    return F.get(pieces, 0), F.get(pieces, 1)


_BROWSER_RUN = r"^(.+?) ([0-9.]+)"


def browser_parts(browser: Column | str) -> tuple[Column, Column, Column]:
    """Browser type, version and platform from ``<type> <version> for <platform>``."""
    halves = F.split(_c(browser), " for ", 2)
    left, platform = F.get(halves, 0), F.get(halves, 1)
    has_run = left.rlike(_BROWSER_RUN)
    kind = F.when(has_run, F.regexp_extract(left, _BROWSER_RUN, 1)).otherwise(left)
    version = F.when(has_run, F.regexp_extract(left, _BROWSER_RUN, 2))
    return kind, version, platform


def screen_size(screen: Column | str) -> tuple[Column, Column]:
    """Width and height from ``WxH``; a missing or non-numeric part is NULL."""
    pieces = F.split(_c(screen), "x")
    return F.get(pieces, 0).try_cast("float"), F.get(pieces, 1).try_cast("float")


def regex_number(text: Column | str, pattern: str, cast: str = "int") -> Column:
    """Group 1 of ``pattern`` as a number; NULL when there is no match or it does not parse.

    The captured text is only ever cast, never evaluated.
    """
    text = _c(text)
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1).try_cast(cast))


# M4 match codes (``M2``) and signed match statuses (``match_status:-1``).
MATCH_CODE_PATTERN = r"^M([0-9]+)"
MATCH_STATUS_PATTERN = r"(?s)^.*:([-+]?[0-9]+)"
