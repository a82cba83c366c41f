"""The day calendar (date dimension).

One row per day of a fixed range with 22 attributes. The same attribute
expressions are reused on fact dates, so facts that only need a date's month or
week never join the calendar; the range check stands in for the inner join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2039, 12, 31)

CALENDAR_COLUMNS = (
    "date",
    "day_of_month",
    "day_of_week",
    "week_of_month",
    "week_of_year",
    "month",
    "quarter",
    "year",
    "day_of_year",
    "days_in_month",
    "day_name",
    "day_short_name",
    "month_name",
    "month_short_name",
    "year_month",
    "year_quarter",
    "month_third",
    "first_day_of_month",
    "last_day_of_month",
    "is_weekend",
    "is_leap_year",
    "is_first_day_of_month",
    "is_last_day_of_month",
)
ATTRIBUTE_COLUMNS = CALENDAR_COLUMNS[1:]


def in_calendar(date: Column, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """True when the date has a calendar row."""
    return date.between(F.lit(start), F.lit(end))


def year_month(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM")


def week_of_month(date: Column) -> Column:
    return F.ceil(F.dayofmonth(date) / F.lit(7)).cast("int")


def month_third(date: Column) -> Column:
    d = F.dayofmonth(date)
    return F.when(d <= 10, F.lit("First")).when(d <= 20, F.lit("Second")).otherwise(F.lit("Third"))


def attributes(date: Column) -> dict[str, Column]:
    """The calendar attributes of a date column, keyed by column name."""
    y = F.year(date)
    last = F.last_day(date)
    dow = F.dayofweek(date)
    return {
        "day_of_month": F.dayofmonth(date),
        "day_of_week": dow,
        "week_of_month": week_of_month(date),
        "week_of_year": F.weekofyear(date),
        "month": F.month(date),
        "quarter": F.quarter(date),
        "year": y,
        "day_of_year": F.dayofyear(date),
        "days_in_month": F.dayofmonth(last),
        "day_name": F.date_format(date, "EEEE"),
        "day_short_name": F.date_format(date, "EEE"),
        "month_name": F.date_format(date, "MMMM"),
        "month_short_name": F.date_format(date, "MMM"),
        "year_month": year_month(date),
        "year_quarter": F.concat(y.cast("string"), F.lit("-Q"), F.quarter(date).cast("string")),
        "month_third": month_third(date),
        "first_day_of_month": F.trunc(date, "MM"),
        "last_day_of_month": last,
        "is_weekend": dow.isin(1, 7),
        "is_leap_year": ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0),
        "is_first_day_of_month": F.dayofmonth(date) == 1,
        "is_last_day_of_month": date == last,
    }


def fiscal_attributes(date: Column, first_month: int) -> dict[str, Column]:
    """Fiscal year (named by the calendar year it ends in) and fiscal quarter for a year starting in ``first_month``."""
    shifted = F.add_months(date, 12 - (first_month - 1)) if first_month != 1 else date
    return {
        "fiscal_year": F.year(shifted),
        "fiscal_quarter": F.quarter(shifted),
    }


def calendar_dim(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END, fiscal_first_month: int | None = None
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    With ``fiscal_first_month`` (1-12) two more columns give the fiscal year
    and quarter of a fiscal year starting in that month.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date")
    )
    attrs = attributes(F.col("date"))
    cols = [attrs[c].alias(c) for c in ATTRIBUTE_COLUMNS]
    if fiscal_first_month is not None:
        cols += [v.alias(k) for k, v in fiscal_attributes(F.col("date"), fiscal_first_month).items()]
    return days.select("date", *cols)


def with_calendar(df: DataFrame, date_col: str = "date", start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Append the calendar attributes of ``date_col``; NULL for dates outside the calendar.

    Equal to a left join with the calendar, computed in place without a join.
    """
    inside = in_calendar(F.col(date_col), start, end)
    attrs = attributes(F.col(date_col))
    return df.withColumns({c: F.when(inside, attrs[c]) for c in ATTRIBUTE_COLUMNS})
