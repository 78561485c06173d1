"""Temporal conversions: packed exchange times, compact text dates, unit changes.

All are Column -> Column expressions built from Spark SQL built-ins, so they
stay inside whole-stage code generation. Invalid input gives NULL, never an
error (ANSI mode is on, so only ``try_`` forms are used).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# MATLAB-style day numbers count days from year 0; this is 1970-01-01.
DATENUM_EPOCH = 719529


def _ts_from_fields(y, mo, d, h, mi, s, ms) -> Column:
    seconds = s.cast("decimal(9,6)") + ms.cast("decimal(9,6)") / F.lit(1000)
    valid = ((h >= 0) & (h < 24) & (mi >= 0) & (mi < 60) & (s >= 0) & (s < 60)
             & (ms >= 0) & (ms < 1000))
    return F.when(valid, F.try_make_timestamp_ntz(y, mo, d, h, mi, seconds))


def _idiv(a: Column, b: int) -> Column:
    return F.call_function("div", a, F.lit(b))


def packed_fields(packed: Column) -> dict[str, Column]:
    """Fields of an integer laid out as yyyyMMddHHmmssSSS (exact integer arithmetic)."""
    p = packed.cast("bigint")
    return {
        "y": _idiv(p, 10 ** 13).cast("int"),
        "mo": (_idiv(p, 10 ** 11) % 100).cast("int"),
        "d": (_idiv(p, 10 ** 9) % 100).cast("int"),
        "h": (_idiv(p, 10 ** 7) % 100).cast("int"),
        "mi": (_idiv(p, 10 ** 5) % 100).cast("int"),
        "s": (_idiv(p, 1000) % 100).cast("int"),
        "ms": (p % 1000).cast("int"),
    }


def packed_timestamp(packed: Column) -> Column:
    """yyyyMMddHHmmssSSS integer -> ``timestamp_ntz`` (wall time); NULL if invalid."""
    f = packed_fields(packed)
    ts = _ts_from_fields(f["y"], f["mo"], f["d"], f["h"], f["mi"], f["s"], f["ms"])
    return F.when(packed >= 0, ts)


def packed_date(packed: Column) -> Column:
    """The date of the first eight digits (yyyyMMdd); NULL if the full value is invalid."""
    return F.to_date(packed_timestamp(packed))


def packed_time_ms(packed: Column) -> Column:
    """Milliseconds since midnight of HHmmssSSS; NULL if the value is invalid."""
    f = packed_fields(packed)
    ms = f["h"] * 3600000 + f["mi"] * 60000 + f["s"] * 1000 + f["ms"]
    return F.when(packed_timestamp(packed).isNotNull(), ms.cast("int"))


def packed_day_number(packed: Column) -> Column:
    """The yyyyMMdd prefix as an integer (a cheap, always-defined day key)."""
    return _idiv(packed.cast("bigint"), 10 ** 9)


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz``, independent of time zone."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), ts)


def micros_to_ntz(us: Column) -> Column:
    return F.timestamp_add("MICROSECOND", us, F.expr(EPOCH_NTZ))


def floor_div(a: Column, b: int) -> Column:
    """Integer floor division, exact for 64-bit values and negative numerators."""
    return F.call_function("div", a - F.pmod(a, F.lit(b)), F.lit(b))


def elapsed_ms(later: Column, earlier: Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``: floor of the µs difference / 1000."""
    diff = ntz_micros(later) - ntz_micros(earlier)
    return floor_div(diff, 1000)


_DATE_COMPACT = r"^[0-9]{8}$"
_DATE_DOTTED = r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$"
_TS_DOTTED = r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"
_TS_COMPACT = r"^[0-9]{17}$"


def _digits(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).cast("int")


def parse_compact_date(text: Column) -> Column:
    """``yyyyMMdd`` or ``yyyy.MM.dd`` text -> date; anything else (or an invalid day) NULL."""
    compact = F.try_make_timestamp_ntz(_digits(text, 1, 4), _digits(text, 5, 2),
                                       _digits(text, 7, 2), F.lit(0), F.lit(0), F.lit(0))
    dotted = F.try_make_timestamp_ntz(_digits(text, 1, 4), _digits(text, 6, 2),
                                      _digits(text, 9, 2), F.lit(0), F.lit(0), F.lit(0))
    return F.to_date(F.when(text.rlike(_DATE_COMPACT), compact)
                      .when(text.rlike(_DATE_DOTTED), dotted))


def parse_compact_timestamp(text: Column) -> Column:
    """``yyyy.MM.ddTHH:mm:ss.SSS`` or 17 digits ``yyyyMMddHHmmssSSS`` -> ``timestamp_ntz``."""
    dotted = _ts_from_fields(_digits(text, 1, 4), _digits(text, 6, 2), _digits(text, 9, 2),
                             _digits(text, 12, 2), _digits(text, 15, 2), _digits(text, 18, 2),
                             _digits(text, 21, 3))
    compact = packed_timestamp(F.when(text.rlike(_TS_COMPACT), text.cast("bigint")))
    return F.when(text.rlike(_TS_DOTTED), dotted).when(text.rlike(_TS_COMPACT), compact)


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def parse_wall_ms(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` text -> ``timestamp_ntz``; NULL if it does not conform."""
    pattern = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"
    ts = _ts_from_fields(_digits(text, 1, 4), _digits(text, 6, 2), _digits(text, 9, 2),
                         _digits(text, 12, 2), _digits(text, 15, 2), _digits(text, 18, 2),
                         _digits(text, 21, 3))
    return F.when(text.rlike(pattern), ts)


def format_wall_ms(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSS")


def time_units(ts: Column) -> dict[str, Column]:
    """Floor of ``ts`` in days, seconds, ms, µs and ns since the epoch."""
    us = ntz_micros(ts)
    return {
        "days": floor_div(us, 86_400_000_000).cast("int"),
        "secs": floor_div(us, 1_000_000),
        "ms": floor_div(us, 1000),
        "us": us,
        "ns": us * F.lit(1000),
    }


def ns_to_ntz(ns: Column) -> Column:
    return micros_to_ntz(floor_div(ns, 1000))


def to_datenum(ts: Column) -> Column:
    """Fractional day number (days since year 0) of a timestamp."""
    return F.lit(DATENUM_EPOCH) + ntz_micros(ts).cast("double") / F.lit(1e6) / F.lit(86400.0)


def from_datenum(datenum: Column) -> Column:
    """Day number -> timestamp of the nearest whole second (half away from zero)."""
    secs = F.round((datenum - F.lit(DATENUM_EPOCH)) * F.lit(86400.0), 0).cast("bigint")
    return micros_to_ntz(secs * F.lit(1_000_000))
