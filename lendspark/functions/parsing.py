"""Typed views of raw loan text, as native Spark column expressions.

Every parser returns NULL for text it cannot read instead of failing, so a dirty record never
stops a job. All of them stay inside whole-stage code generation; none calls into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendspark.schema import MONTH_ABBREVIATIONS

# A plain decimal number with optional sign, fraction and exponent, outer white space allowed.
# Spark's own cast would also accept 'NaN', 'Infinity' and a trailing 'd' or 'f'.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# A month written as an English three-letter abbreviation, a hyphen and a four-digit year.
MONTH_PATTERN = r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_double(c: Column | str) -> Column:
    """Text to DOUBLE, or NULL when the text is not a plain number."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def safe_int(c: Column | str) -> Column:
    """Text to INT, rounding half away from zero; NULL when unreadable or out of range."""
    return F.round(safe_double(c)).try_cast("int")


def parse_term(c: Column | str) -> Column:
    """Loan term such as ' 36 months' to whole months."""
    return safe_int(F.trim(F.replace(_col(c).cast("string"), F.lit("months"), F.lit(""))))


def parse_percent(c: Column | str) -> Column:
    """Percent text such as '13.49%' to 13.49; the value is not divided by 100."""
    return safe_double(F.replace(_col(c).cast("string"), F.lit("%"), F.lit("")))


def parse_month_date(c: Column | str) -> Column:
    """'Dec-2018' to the DATE 2018-12-01; any other text gives NULL.

    The month name must have a capital first letter, as the export writes it. Spark's
    date-pattern parser ignores case, so the shape is checked first and the parts are
    assembled directly.
    """
    c = _col(c)
    month = ((F.instr(F.lit(MONTH_ABBREVIATIONS), F.substring(c, 1, 3)) + 2) / 3).cast("int")
    year = F.substring(c, 5, 4).cast("int")
    return F.when(c.rlike(MONTH_PATTERN), F.make_date(year, month, F.lit(1)))


def parse_month(c: Column | str) -> Column:
    """'Dec-2018' to day 1 of that month at midnight, as TIMESTAMP_NTZ."""
    return parse_month_date(c).cast("timestamp_ntz")


def first_integer(c: Column | str) -> Column:
    """First run of ASCII digits as INT, or NULL when there is none."""
    digits = F.regexp_extract(_col(c), "([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def years_before(c: Column | str, years: int | Column) -> Column:
    """Shift a date back by whole calendar years."""
    n = years if isinstance(years, Column) else F.lit(years)
    return F.add_months(_col(c), -12 * n)


def month_index(c: Column | str) -> Column:
    """Months since year 0 of a date or timestamp, for whole-month differences."""
    c = _col(c)
    return F.year(c) * 12 + F.month(c)


def year_month(c: Column | str) -> Column:
    """YYYY-MM text of a date or timestamp."""
    return F.date_format(_col(c), "yyyy-MM")


def calendar_parts(c: Column | str) -> list[Column]:
    """Year, month and quarter as BIGINT, full English month name, and YYYY-MM."""
    c = _col(c)
    return [
        F.year(c).cast("bigint").alias("year"),
        F.month(c).cast("bigint").alias("month"),
        F.quarter(c).cast("bigint").alias("quarter"),
        F.date_format(c, "MMMM").alias("month_name"),
        year_month(c).alias("year_month"),
    ]
