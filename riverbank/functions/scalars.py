"""Column expressions shared by the jobs.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riverbank.functions.columns import as_col

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATETIME_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"
BATCH_LABEL_FORMAT = "yyyyMMdd_HHmmss"


def parse_date(value, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date, strictly: four-digit year, two-digit month and day,
    a real calendar date and nothing else.  Anything else gives NULL."""
    text = as_col(value)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, fmt))


def parse_timestamp(value) -> Column:
    """ISO 8601 text to timestamp in the session zone; unreadable, partial or
    impossible times give NULL instead of failing the query."""
    text = as_col(value)
    return F.when(text.rlike(ISO_DATETIME_PATTERN), F.try_to_timestamp(text))


def format_timestamp(value, fmt: str = DATETIME_TEXT_FORMAT) -> Column:
    """Timestamp to text; the default drops the fraction (truncates)."""
    return F.date_format(as_col(value), fmt)


def to_money(value, precision: int = 18, scale: int = 2) -> Column:
    """Double to exact money.

    The double's shortest decimal text is rounded half away from zero to
    ``scale`` places, so 1.005 gives 1.01 and -0.125 gives -0.13.  NULL, NaN,
    infinities and values too large for ``decimal(precision, scale)`` give
    NULL.
    """
    exact = as_col(value).cast("string").try_cast("decimal(38,20)")
    return F.round(exact, scale).try_cast(f"decimal({precision},{scale})")


def utc_date(value) -> Column:
    """Calendar date of a timestamp (session zone, pinned to UTC by the jobs)."""
    return F.to_date(as_col(value))


def month_start(value) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(as_col(value)), "MM")


def hour_start(value) -> Column:
    """A timestamp truncated to its hour."""
    return F.date_trunc("hour", as_col(value))


def day_difference(later, earlier) -> Column:
    """Whole calendar days between two dates."""
    return F.datediff(F.to_date(as_col(later)), F.to_date(as_col(earlier)))


def load_timestamp() -> Column:
    """The load time of a run; one value for the whole query."""
    return F.current_timestamp()


def item_total(quantity="quantity", unit_price="unit_price") -> Column:
    """Line value: quantity times unit price, exact decimal arithmetic."""
    return as_col(quantity) * as_col(unit_price)


def round_half_up_ratio(total, count, scale: int = 2) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` places.

    Exact for decimal totals: the division is done on integer units of the
    last place, ``(2 * |units| + n) div (2 * n)``, so no intermediate
    rounding of the quotient can move the result.  NULL when ``count`` is 0
    or NULL, or when ``total`` is NULL.
    """
    total_col, count_col = as_col(total), as_col(count)
    units = (total_col * F.lit(10 ** scale)).cast("decimal(38,0)")
    n = count_col.cast("decimal(38,0)")
    numerator = F.abs(units) * 2 + n
    divisor = n * 2
    quotient = ((numerator - numerator % divisor) / divisor).cast("decimal(38,0)")
    signed = F.when(units < 0, -quotient).otherwise(quotient)
    result = (signed / F.lit(10 ** scale)).cast(f"decimal(38,{scale})")
    return F.when((count_col != 0) & total_col.isNotNull(), result)


def safe_average(total, count, scale: int = 2) -> Column:
    """Average to ``scale`` places, NULL on a zero divisor."""
    return round_half_up_ratio(total, count, scale)


def default_value(value, fallback) -> Column:
    """Replace NULL by a fallback value."""
    return F.coalesce(as_col(value), F.lit(fallback) if not isinstance(fallback, Column) else fallback)


def conditional_label(condition: Column, when_true: str, when_false: str) -> Column:
    """Two-way text label."""
    return F.when(condition, F.lit(when_true)).otherwise(F.lit(when_false))


def batch_label(value) -> Column:
    """Time to a batch name such as 20250101_001000."""
    return F.date_format(as_col(value), BATCH_LABEL_FORMAT)


def trim_whitespace(value) -> Column:
    """Remove leading and trailing white space of any kind, non-breaking and
    ideographic spaces included."""
    return F.regexp_replace(as_col(value), r"(?U)^\s+|\s+$", "")
