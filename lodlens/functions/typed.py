"""Typed views of literals: XSD lexical checks, numeric and UTC time values.

Guards are regular expressions on the trimmed text, so values that a plain
cast would accept but XSD rejects (``'1d'``, ``'2004'``) stay null, and
values a cast would reject never raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import vocab as V

_INTEGER_RE = r"^[+-]?[0-9]+$"
_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_FLOAT_RE = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?INF)$"
_BOOLEAN_RE = r"^(true|false|1|0)$"
_ZONE = r"(Z|[+-](?:(?:0[0-9]|1[0-3]):[0-5][0-9]|14:00))?"
_DATE_RE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})" + _ZONE + "$"
_DATETIME_RE = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([01][0-9]|2[0-3]):([0-5][0-9]):"
                r"([0-5][0-9])(\.[0-9]+)?" + _ZONE + "$")

# Lexical forms also allow years before 0 and after 9999, and midnight at the end of a day.
_DAY = r"^(-?)(?:[1-9][0-9]*)?([0-9]{4})-([0-9]{2})-([0-9]{2})"
_END_OF_DAY = r"T24:00:00(\.0+)?"
_ANY_DATE_RE = _DAY + _ZONE + "$"
_ANY_DATETIME_RE = (_DAY + r"(?:T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?|" + _END_OF_DAY + ")" + _ZONE + "$")

INTEGER_TYPES = [V.XSD + k for k in V.XSD_INTEGER_RANGES]
NUMERIC_TYPES = INTEGER_TYPES + [V.XSD_DECIMAL, *V.XSD_FLOATS]
TIME_TYPES = [V.XSD_DATE, V.XSD_DATETIME]
CHECKED_TYPES = NUMERIC_TYPES + TIME_TYPES + [V.XSD_BOOLEAN]

def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as timestamp_ntz."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def trimmed(col: str = "o") -> Column:
    """Literal text without surrounding whitespace (XSD whitespace collapse)."""
    return F.expr(f"trim(BOTH ' \\t\\n\\r' FROM `{col}`)")


def _integer_ok(text: Column, dt: Column) -> Column:
    dec = text.try_cast("decimal(38,0)")
    sign = text.try_cast("double")
    checks = None
    for name, (lo, hi) in V.XSD_INTEGER_RANGES.items():
        cond = F.lit(True)
        if lo is not None or hi is not None:
            bounded = lo is not None and hi is not None
            if bounded:
                cond = dec.isNotNull() & (dec >= F.lit(str(lo)).cast("decimal(38,0)")) & (dec <= F.lit(str(hi)).cast("decimal(38,0)"))
            elif lo is not None:
                cond = sign >= F.lit(float(lo))
            else:
                cond = sign <= F.lit(float(hi))
        branch = (dt == F.lit(V.XSD + name), cond)
        checks = F.when(*branch) if checks is None else checks.when(*branch)
    return text.rlike(_INTEGER_RE) & checks.otherwise(F.lit(False))


def lexical_ok(text: Column, dt: Column) -> Column:
    """True when ``text`` (already trimmed) is a valid lexical form of a checked
    datatype; null for datatypes that are not checked."""
    return (F.when(dt.isin(INTEGER_TYPES), _integer_ok(text, dt))
            .when(dt == V.XSD_DECIMAL, text.rlike(_DECIMAL_RE))
            .when(dt.isin(*V.XSD_FLOATS), text.rlike(_FLOAT_RE))
            .when(dt == V.XSD_BOOLEAN, text.rlike(_BOOLEAN_RE))
            .when(dt == V.XSD_DATE, text.rlike(_ANY_DATE_RE) & _day_exists(text))
            .when(dt == V.XSD_DATETIME, text.rlike(_ANY_DATETIME_RE) & _day_exists(text)))


def _day_exists(text: Column) -> Column:
    """Whether the calendar has the day that ``text`` begins with, in any year.  Years repeat every 400."""
    def g(i):
        return F.regexp_extract(text, _DAY, i).try_cast("int")
    year = F.when(text.startswith("-"), -g(2)).otherwise(g(2))
    return F.try_make_timestamp_ntz(F.pmod(year, F.lit(400)) + 2000, g(3), g(4), F.lit(0), F.lit(0), F.lit(0)).isNotNull()


def _zone_seconds(zone: Column) -> Column:
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    hh = F.substring(zone, 2, 2).cast("int")
    mm = F.substring(zone, 5, 2).cast("int")
    return F.when((zone == "") | (zone == "Z"), F.lit(0)).otherwise(sign * (hh * 3600 + mm * 60))


def _to_utc(local: Column, zone: Column) -> Column:
    return local + F.make_dt_interval(secs=(-_zone_seconds(zone)).cast("decimal(18,6)"))


def _date_value(text: Column) -> Column:
    def g(i):
        return F.regexp_extract(text, _DATE_RE, i)
    local = F.try_make_timestamp_ntz(g(1).cast("int"), g(2).cast("int"), g(3).cast("int"),
                                     F.lit(0), F.lit(0), F.lit(0))
    return F.when(text.rlike(_DATE_RE), _to_utc(local, g(4)))


def _datetime_value(text: Column) -> Column:
    ends_day = text.rlike(_END_OF_DAY)
    text = F.when(ends_day, F.regexp_replace(text, _END_OF_DAY, "T00:00:00")).otherwise(text)

    def g(i):
        return F.regexp_extract(text, _DATETIME_RE, i)
    frac = F.rpad(F.substring(g(7), 2, 6), 6, "0")
    secs = F.concat(g(6), F.lit("."), frac).try_cast("decimal(8,6)")
    local = F.try_make_timestamp_ntz(g(1).cast("int"), g(2).cast("int"), g(3).cast("int"),
                                     g(4).cast("int"), g(5).cast("int"), secs)
    local = local + F.make_dt_interval(days=F.when(ends_day, 1).otherwise(0))
    return F.when(text.rlike(_DATETIME_RE), _to_utc(local, g(8)))


def number_value(text: Column, dt: Column) -> Column:
    """Finite double value of a well-formed numeric literal, else null."""
    ok = (F.when(dt.isin(INTEGER_TYPES), _integer_ok(text, dt))
          .when(dt == V.XSD_DECIMAL, text.rlike(_DECIMAL_RE))
          .when(dt.isin(*V.XSD_FLOATS), text.rlike(_FLOAT_RE))
          .otherwise(F.lit(False)))
    num = text.try_cast("double")
    finite = ~F.isnan(num) & (F.abs(num) != F.lit(float("inf")))
    return F.when(ok & finite, num)


def time_value(text: Column, dt: Column) -> Column:
    """UTC ``timestamp_ntz`` of a well-formed xsd:date or xsd:dateTime literal."""
    return (F.when(dt == V.XSD_DATE, _date_value(text))
            .when(dt == V.XSD_DATETIME, _datetime_value(text)))


def typed_values(t):
    """Add ``o_number`` (double) and ``o_time`` (UTC timestamp_ntz) to triples."""
    lit = F.col("o_kind") == "literal"
    text, dt = trimmed("o"), F.col("o_datatype")
    return t.select("*",
                    F.when(lit, number_value(text, dt)).alias("o_number"),
                    F.when(lit, time_value(text, dt)).alias("o_time"))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp_ntz, independent of session zone."""
    seconds = (ts - epoch_ntz()).cast("interval second").cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("long")


def from_epoch_seconds(secs: Column) -> Column:
    """timestamp_ntz for whole seconds since 1970-01-01."""
    return epoch_ntz() + F.make_dt_interval(secs=secs.cast("decimal(18,6)"))


def mean_time(ts: Column) -> Column:
    """Aggregate: mean of timestamp_ntz values, floored to the whole second.

    The sum is a decimal and the division is one of integers, so no rounding
    can reach the next or previous second.
    """
    return mean_from_micros(F.sum(epoch_micros(ts).cast("decimal(20,0)")), F.count(ts))


def mean_from_micros(total: Column, times: Column) -> Column:
    """Mean of ``times`` times whose microseconds since 1970 add up to ``total``; null if there are none."""
    count = F.nullif(times * 1_000_000, F.lit(0)).cast("decimal(38,0)")
    whole = F.call_function("div", total, count)
    return from_epoch_seconds(whole - F.when(total % count < 0, 1).otherwise(0))
