"""Reusable column expressions.

Everything here is a composition of built-in ``pyspark.sql.functions``, so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tidy_symbol(c="symbol") -> Column:
    """A ticker trimmed of blanks and upper-cased."""
    return F.upper(F.trim(col(c)))


def nan_to_null(c) -> Column:
    """NaN becomes NULL; Spark would otherwise order NaN above every number."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def log_ratio(num, den) -> Column:
    """ln(num / den); NULL when an operand is NULL, den is 0 or the ratio is not positive."""
    ratio = F.try_divide(col(num), col(den))
    return F.when(ratio > 0, F.ln(ratio))


def series_window(key: str = "symbol", order: str = "date") -> WindowSpec:
    """Rows of one series in date order."""
    return Window.partitionBy(key).orderBy(order)


def rolling(fn, c, n: int, w: WindowSpec) -> Column:
    """``fn`` over the current row and the ``n - 1`` rows before it.

    NULL unless all ``n`` rows exist and hold a value, which is how a
    trailing window over a daily series is defined here.
    """
    frame = w.rowsBetween(-(n - 1), 0)
    return F.when(F.count(col(c)).over(frame) == n, fn(col(c)).over(frame))


def forward_then_backward_fill(c, w: WindowSpec, whole: WindowSpec) -> Column:
    """The nearest earlier value; leading gaps take the first later value.

    ``w`` is the ordered series window, ``whole`` the same window over the
    whole partition.  The backward part only fills leading gaps, so it is
    the first value of the series, computed once per partition rather than
    with a per-row following frame.
    """
    ffill = F.last(col(c), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    first = F.first(col(c), ignorenulls=True).over(
        whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return F.coalesce(ffill, first)


def weekday(c) -> Column:
    """Day of the week, Monday 0 to Sunday 6."""
    return F.weekday(col(c))


def add_weekdays(c, n: int) -> Column:
    """``c`` plus ``n`` weekdays (n >= 1); weekends are skipped, holidays are not.

    From a weekend day the count starts at the next Monday.
    """
    d = col(c)
    wd = F.weekday(d)
    offset = (F.lit(n) + F.lit(2) * F.floor((F.least(wd, F.lit(4)) + F.lit(n)) / 5)
              - F.greatest(wd - F.lit(4), F.lit(0)))
    return F.date_add(d, offset.cast("int"))


def previous_weekday(c) -> Column:
    """The weekday before ``c``: Monday gives Friday, Sunday gives Friday."""
    d = col(c)
    back = (F.when(F.weekday(d) == 0, 3).when(F.weekday(d) == 6, 2)
            .otherwise(1))
    return F.date_sub(d, back)


def utc_date(c) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), col(c)))


def utc_wall_clock(c) -> Column:
    """An instant as a zone-less UTC wall-clock value."""
    return F.convert_timezone(None, F.lit("UTC"), col(c))


def sign(c) -> Column:
    """-1, 0 or 1."""
    return F.signum(col(c))
