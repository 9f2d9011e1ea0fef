"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage code generation
with no Python in the row path.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Formats accepted for a customer's join date, tried in this order after trimming.
JOIN_DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")

#: A cleaned interest rate must be a plain decimal number: digits with at most one point.
PLAIN_DECIMAL = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"


def ts_lit(value: datetime | date) -> Column:
    """A naive timestamp literal, independent of the session and Python time zones."""
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value: datetime | date) -> Column:
    return F.lit(value.strftime("%Y-%m-%d")).cast("date")


def shift_months(value: datetime, months: int) -> datetime:
    """Calendar month shift that clamps to the month's last day (Jan 31 - 1 month = Dec 31)."""
    index = value.year * 12 + value.month - 1 + months
    year, month = divmod(index, 12)
    day = min(value.day, calendar.monthrange(year, month + 1)[1])
    return value.replace(year=year, month=month + 1, day=day)


def midnight(value: datetime) -> datetime:
    return datetime(value.year, value.month, value.day)


def days_before(value: datetime, days: int) -> datetime:
    return value - timedelta(days=days)


def parse_join_date(col: str | Column) -> Column:
    """Join date text to a naive timestamp; blanks, junk and impossible dates become null."""
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    parsed = [F.try_to_timestamp(text, F.lit(fmt)) for fmt in JOIN_DATE_FORMATS]
    return F.coalesce(*parsed).cast("timestamp_ntz")


def clean_rate(col: str | Column) -> Column:
    """Interest-rate text in percent to decimal(9,4).

    The text is trimmed and a comma or the Arabic decimal separator U+066B is read as the
    decimal point; what remains must be a plain decimal number, so ``6.75%``, ``1,234.5``,
    ``nan``, ``unknown`` and the empty string give null.
    """
    text = F.translate(F.trim(F.col(col) if isinstance(col, str) else col), ",٫", "..")
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("decimal(9,4)"))


def mask_id(col: str | Column) -> Column:
    """First three characters, ``***``, last two: ``1234567`` gives ``123***67``.

    Short identifiers are revealed in full, so this is a display mask, not anonymisation.
    """
    text = (F.col(col) if isinstance(col, str) else col).cast("string")
    return F.concat(F.left(text, F.lit(3)), F.lit("***"), F.right(text, F.lit(2)))


def weekday_monday0(col: str | Column) -> Column:
    """Day of week with Monday as 0 and Sunday as 6."""
    return F.weekday(F.col(col) if isinstance(col, str) else col)


def day_name(col: str | Column) -> Column:
    """Full English day name, such as ``Monday``."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, "EEEE")


def month_name(col: str | Column) -> Column:
    """Full English month name, such as ``January``."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, "MMMM")


def is_yes(col: str | Column) -> Column:
    """Resolved flag read case-insensitively but untrimmed: ``Yes``/``YES`` count, `` Yes`` does not."""
    return F.coalesce(F.lower(F.col(col) if isinstance(col, str) else col) == F.lit("yes"), F.lit(False))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Division as double that gives null, not an error, for a zero or null denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_mean(col: str | Column) -> Column:
    """Mean of a decimal column as double: the sum stays exact in decimal before one division.

    Spark's ``avg`` on decimals rounds the result to six places; this keeps full precision.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def literal_table(spark, columns: tuple[str, ...], rows: list[tuple]) -> "DataFrame":
    """A small fixed table (segment labels, buckets, weekdays) built on the JVM side.

    The rows become one array of literal structs exploded from a one-row range, so no Python
    data is shipped; use it for domains of a few fixed values, not for data.
    """
    structs = [F.struct(*[F.lit(v).alias(c) for c, v in zip(columns, row)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
