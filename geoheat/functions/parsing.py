"""Column expressions that turn raw trip and zone text into typed values.

Every rule here is a pure JVM-side expression, so it runs inside whole-stage
code generation and composes into any projection or filter.

Validity rules shared by every job:

* a number is a trimmed decimal literal (optional sign, digits, optional
  fraction, optional exponent) whose double value is finite;
* a point is the text with every '(' and ')' removed, split on ',', whose
  first two pieces are numbers (longitude, latitude); later pieces are ignored;
* a rectangle is the text split on ',' whose first four pieces are numbers
  x1, y1, x2, y2 (opposite corners, in either order); later pieces are ignored;
* a time is the trimmed text ``YYYY-MM-DD HH:MM:SS`` (or with ``T`` as the
  separator), with an optional fraction of a second, naming a real calendar
  date and a clock time from 00:00:00 to 23:59:59.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal literal accepted as a coordinate: sign, digits, fraction, exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Pickup time layout: date, space or 'T', 24-hour clock, optional fraction.
TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?$"
)

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a variable.

    Catalyst substitutes a projected alias into every expression that uses it,
    so a parse whose result is tested and then used would run several times per
    row. A one-element ``transform`` binds the value to a lambda variable
    instead, which later references read without recomputing.
    """
    return F.get(F.transform(F.array(value), body), 0)


def parse_number(token: Column | str) -> Column:
    """Finite double from a trimmed decimal token, else NULL.

    The pattern is checked before the cast, so malformed text never reaches the
    (much slower) failing cast.
    """
    return bind(
        F.trim(_col(token)),
        lambda t: F.when(
            t.rlike(NUMBER_PATTERN),
            bind(t.try_cast("double"), lambda d: F.when(F.abs(d) < F.lit(_INF), d)),
        ),
    )


def parse_point(text: Column | str) -> Column:
    """``struct<lon double, lat double>`` from ``(lon,lat)`` text, NULL when invalid."""

    def check(s: Column) -> Column:
        return F.when(s["lon"].isNotNull() & s["lat"].isNotNull(), s)

    return bind(
        F.split(F.translate(_col(text), "()", ""), ","),
        lambda parts: bind(
            F.struct(
                parse_number(F.get(parts, 0)).alias("lon"),
                parse_number(F.get(parts, 1)).alias("lat"),
            ),
            check,
        ),
    )


def parse_rectangle(text: Column | str) -> Column:
    """``struct<min_lon, min_lat, max_lon, max_lat>`` from ``x1,y1,x2,y2`` text.

    The corners may come in either order; the box is normalised to min/max.
    NULL when any of the first four values is missing or not a finite number.
    """

    def box(s: Column) -> Column:
        valid = s["x1"].isNotNull() & s["y1"].isNotNull() & s["x2"].isNotNull() & s["y2"].isNotNull()
        return F.when(
            valid,
            F.struct(
                F.least(s["x1"], s["x2"]).alias("min_lon"),
                F.least(s["y1"], s["y2"]).alias("min_lat"),
                F.greatest(s["x1"], s["x2"]).alias("max_lon"),
                F.greatest(s["y1"], s["y2"]).alias("max_lat"),
            ),
        )

    return bind(
        F.split(_col(text), ","),
        lambda parts: bind(
            F.struct(*[parse_number(F.get(parts, i)).alias(k) for i, k in enumerate(("x1", "y1", "x2", "y2"))]),
            box,
        ),
    )


def parse_time(text: Column | str) -> Column:
    """Wall-clock ``timestamp_ntz`` from pickup-time text, NULL when invalid.

    Impossible dates such as 2010-02-30 fail the cast and give NULL.
    """
    return bind(F.trim(_col(text)), lambda t: F.when(t.rlike(TIME_PATTERN), t.try_cast("timestamp_ntz")))


def period_of(ts: Column | str) -> Column:
    """Calendar month ``YYYY-MM`` of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_index(ts: Column | str) -> Column:
    """Months since year 0 (``year * 12 + month - 1``), for month arithmetic."""
    c = _col(ts)
    return F.year(c) * 12 + F.month(c) - 1


def period_index(period: Column | str) -> Column:
    """Months since year 0 from ``YYYY-MM`` text."""
    c = _col(period)
    return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int") - 1
