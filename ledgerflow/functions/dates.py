"""Mixed-format sale-date parsing as Spark column expressions.

Order exports write dates in many shapes, sometimes several within one file.
Each text is read on its own, trying an ordered list of date forms; the first
form that yields a real calendar date wins, and the time of day is dropped:

1. ``y-M-d`` and ``y/M/d`` with a four-digit year
2. ``M/d/yyyy``, then ``d/M/yyyy``
3. ``M-d-yyyy``, then ``d-M-yyyy``
4. ``M-d-yy``, then ``d-M-yy`` (two-digit years are 2000 to 2099)
5. ``d MMM yyyy`` with an English three-letter month in any case

Days and months have one or two digits, so an ambiguous date is month-first
unless the feed is declared day-first. Any form may be followed by a space or
``T`` and a time: hours and minutes, optional seconds, 24-hour or 12-hour with
AM/PM in any case. Anything else, or an impossible date, gives null.

The work is split into stages (trim, classify, cut out the three parts of the day,
build the date) so that each regular expression runs once per row and the
generated code stays small; :func:`with_sale_date` applies the stages to a
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.stages import apply_stages
from ledgerflow.functions.text import strip_outer_space

_TIME_24 = r"(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?"
_TIME_12 = r"(?:0?[1-9]|1[0-2]):[0-5][0-9](?::[0-5][0-9])? ?[AaPp][Mm]"
_TIME = rf"(?:[ T](?:{_TIME_12}|{_TIME_24}))?"

# Year first: y-M-d or y/M/d (the separator repeats).
YEAR_FIRST = rf"^[0-9]{{4}}([-/])[0-9]{{1,2}}\1[0-9]{{1,2}}{_TIME}$"
# Year last: a/b/yyyy, a-b-yyyy or a-b-yy.
YEAR_LAST = rf"^[0-9]{{1,2}}(?:/[0-9]{{1,2}}/[0-9]{{4}}|-[0-9]{{1,2}}-(?:[0-9]{{4}}|[0-9]{{2}})){_TIME}$"
# Day, English month abbreviation, year: '4 mar 2024'.
MONTH_NAME = rf"^[0-9]{{1,2}} [A-Za-z]{{3}} [0-9]{{4}}{_TIME}$"

# English month abbreviations, January to December.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec")

KIND_YEAR_FIRST, KIND_YEAR_LAST, KIND_MONTH_NAME = 1, 2, 3


def _month_numbers() -> Column:
    return F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS, 1)
                          for x in (F.lit(m), F.lit(i))])


def days_in_month(y: Column, m: Column) -> Column:
    """Days of month ``m`` of year ``y`` (Gregorian leap years), by integer arithmetic."""
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return (F.when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
            .when(m.isin(4, 6, 9, 11), F.lit(30))
            .otherwise(F.lit(31)))


def is_calendar_date(y: Column, m: Column, d: Column) -> Column:
    """True when (y, m, d) is a real date with a year from 1 to 9999."""
    return ((y >= 1) & (y <= 9999) & (m >= 1) & (m <= 12) & (d >= 1)
            & (d <= days_in_month(y, m)))


def date_kind(text: Column) -> Column:
    """Which date form a trimmed text has (1, 2 or 3), or null for none."""
    return (F.when(text.rlike(YEAR_FIRST), F.lit(KIND_YEAR_FIRST))
            .when(text.rlike(YEAR_LAST), F.lit(KIND_YEAR_LAST))
            .when(text.rlike(MONTH_NAME), F.lit(KIND_MONTH_NAME)))


def day_text(text: Column, kind: Column) -> Column:
    """The day of a classified text with ``-`` between its parts; a time joined by ``T`` may follow a month-name day."""
    numeric = F.substring_index(F.substring_index(text, " ", 1), "T", 1)
    return (F.when(kind == KIND_MONTH_NAME, F.replace(F.substring_index(text, " ", 3), F.lit(" "), F.lit("-")))
            .when(kind.isNotNull(), F.replace(numeric, F.lit("/"), F.lit("-"))))


def day_parts(day: Column) -> tuple[Column, Column, Column]:
    """The three parts of a :func:`day_text`, found by its separators: cheaper than a regular expression on each row."""
    return (F.substring_index(day, "-", 1),
            F.substring_index(F.substring_index(day, "-", 2), "-", -1),
            F.substring(F.substring_index(day, "-", -1), 1, 4))


def sale_date_stages(source_col: str, out_col: str, day_first: bool = False) -> list[list[Column]]:
    """Read a date text in projection stages: trim; classify; the day without its time;
    its parts as integers; candidate (year, month, day); one validated
    ``make_date``. A text that fits no form gives null.

    Each stage refers only to earlier stages' columns, so every regular
    expression runs once per row and the generated code stays compact. Helper
    columns start with ``__`` and are dropped by ``apply_stages``.
    """
    p = f"__date_{out_col}_"

    def c(name: str) -> Column:
        return F.col(p + name)

    kind = c("kind")
    part_a, part_b, part_c = day_parts(c("day"))
    a, b, n3 = c("a"), c("b"), c("c")
    year_last = F.when(c("c_len") == 2, n3 + 2000).otherwise(n3)
    one, two = (b, a) if day_first else (a, b)
    first = [c("y1"), c("m1"), c("d1")]
    second = [c("y2"), c("m2"), c("d2")]
    return [
        [strip_outer_space(F.col(source_col)).alias(p + "text")],
        [date_kind(c("text")).alias(p + "kind")],
        [day_text(c("text"), kind).alias(p + "day")],
        [part_a.try_cast("int").alias(p + "a"), part_c.try_cast("int").alias(p + "c"), F.length(part_c).alias(p + "c_len"),
         F.when(kind == KIND_MONTH_NAME, F.try_element_at(_month_numbers(), F.lower(part_b)))
         .otherwise(part_b.try_cast("int")).alias(p + "b")],
        [F.when(kind == KIND_YEAR_FIRST, a).when(kind == KIND_YEAR_LAST, year_last)
         .when(kind == KIND_MONTH_NAME, n3).alias(p + "y1"),
         F.when(kind == KIND_YEAR_FIRST, b).when(kind == KIND_YEAR_LAST, one)
         .when(kind == KIND_MONTH_NAME, b).alias(p + "m1"),
         F.when(kind == KIND_YEAR_FIRST, n3).when(kind == KIND_YEAR_LAST, two)
         .when(kind == KIND_MONTH_NAME, a).alias(p + "d1"),
         # Only a numeric date with the year last has a second reading (day and month swapped).
         F.when(kind == KIND_YEAR_LAST, year_last).alias(p + "y2"), two.alias(p + "m2"), one.alias(p + "d2")],
        [F.when(is_calendar_date(*first), F.make_date(*first))
         .when(is_calendar_date(*second), F.make_date(*second)).alias(out_col)],
    ]


def with_sale_date(df: DataFrame, source_col: str, out_col: str, day_first: bool = False) -> DataFrame:
    """Add ``out_col``, the date read from ``source_col``, in small projection stages."""
    return apply_stages(df, sale_date_stages(source_col, out_col, day_first))


def format_day(c: Column) -> Column:
    """A date as ``dd-mm-yyyy`` text, the day format of exported reports."""
    return F.date_format(c, "dd-MM-yyyy")


def parse_day_text(c: Column) -> Column:
    """Read ``d-m-yyyy`` day text (day first) back as a date; null when it is not one."""
    return F.when(c.rlike(r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"), F.try_to_date(c, "d-M-yyyy"))
