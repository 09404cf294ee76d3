"""Column expressions: text keys, ticket codes, ages, occupancy and row keys.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text equality of names, titles and logins ignores case and accents but not
# trailing spaces, like the store's default collation.
CI_COLLATION = "UNICODE_CI_AI"

_EPOCH = dt.datetime(1970, 1, 1)


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci(c: Column | str) -> Column:
    """The value under the case- and accent-insensitive collation (for keys and sorts)."""
    return F.collate(col(c), CI_COLLATION)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock time read as UTC."""
    return F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), col(ts))


def ticket_code(id_event: Column | str, id_participant: Column | str,
                registered_at: Column | str) -> Column:
    """Printed ticket code: upper-case hex of showing id, participant id and the
    registration time in epoch seconds, joined by '-' (e.g. '2-B-683C40C0')."""
    return F.concat(
        F.hex(col(id_event)), F.lit("-"),
        F.hex(col(id_participant)), F.lit("-"),
        F.hex(epoch_seconds(registered_at)),
    )


def normalized_code(code: Column | str) -> Column:
    """A scanned code compared ignoring case only (spaces are kept, so they never match)."""
    return F.upper(col(code))


def as_date(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def age_on(birth_date: Column | str, as_of: dt.date | str | Column) -> Column:
    """Completed years from ``birth_date`` to ``as_of``.

    year difference, minus one when as_of's month and day come before the birth
    month and day (born 29 February is a year older on 1 March).
    """
    b, a = col(birth_date), as_date(as_of)
    before = (F.month(a) * 100 + F.dayofmonth(a)) < (F.month(b) * 100 + F.dayofmonth(b))
    return (F.year(a) - F.year(b) - F.when(before, 1).otherwise(0)).cast("bigint")


def occupancy_rate(sold: Column | str, seats: Column | str) -> Column:
    """sold x 100 / seats as text with one decimal and '%', rounded half away from
    zero on exact integers ('28.8%' for 23 of 80); NULL for zero seats."""
    s, m = col(sold).cast("bigint"), col(seats).cast("bigint")
    num = F.abs(s) * 1000
    den = F.abs(m)
    tenths = _div(num * 2 + den, den * 2)
    negative = (s < 0) != (m < 0)
    text = F.concat(
        F.when(negative & (tenths > 0), F.lit("-")).otherwise(F.lit("")),
        _div(tenths, F.lit(10)).cast("string"), F.lit("."),
        (tenths % 10).cast("string"), F.lit("%"),
    )
    return F.when(m == 0, F.lit(None).cast("string")).otherwise(text)


def _div(a: Column, b: Column) -> Column:
    """Exact integer division of non-negative longs (no floating point rounding)."""
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def row_key(*cols: Column | str) -> Column:
    """Key values as decimal text joined by '|', a NULL part written as ''."""
    return F.concat_ws("|", *[F.coalesce(col(c).cast("string"), F.lit("")) for c in cols])


def strict_date(text: Column | str) -> Column:
    """Text in the exact form yyyy-mm-dd as a date; NULL when unparsable."""
    t = col(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), t.try_cast("date"))


def is_time_of_day(text: Column | str) -> Column:
    """HH:mm:ss with hours 00-23 and minutes and seconds 00-59."""
    return col(text).rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$")
