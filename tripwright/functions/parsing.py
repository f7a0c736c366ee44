"""Turning raw trip-file text into typed values.

Every rule is total: malformed text gives NULL rather than an error, so the
expressions are safe with ANSI mode on and compile into whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign and digits, with white space around allowed.
WHOLE_NUMBER_PATTERN = r"^\s*(-?[0-9]+)\s*\z"
# Exactly YYYY-MM-DD; the calendar check is done by the date parser.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# H:MM or HH:MM, minute 00 to 59, no spaces; the hour is not limited to 23.
CLOCK_PATTERN = r"^([0-9]{1,2}):([0-5][0-9])\z"

MINUTES_PER_DAY = 1440

# Delay bounds in minutes and the category names, first match wins.
DELAY_BOUNDS = (0, 10, 20)
DELAY_CATEGORIES = ("On Time", "Short Delay", "Medium Delay", "Long Delay")
LONG_DELAY_BOUND = 20


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(text: Column | str) -> Column:
    """Integer from text such as ' 42' or '-5'; '12.0', 'n/a' and '' give NULL.

    A failed match extracts '', which the checked cast turns into NULL, so
    the pattern runs once per cell.
    """
    return F.regexp_extract(col(text), WHOLE_NUMBER_PATTERN, 1).try_cast("int")


def service_date(text: Column | str) -> Column:
    """A real calendar day written exactly as YYYY-MM-DD, else NULL.

    The pattern fixes the shape; the checked cast then rejects impossible
    days such as 2022-02-30 and is several times cheaper than a formatter.
    """
    c = col(text)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def clock_match(text: Column | str) -> Column:
    """The clock text when it is a valid H:MM / HH:MM clock, else ''."""
    return F.regexp_extract(col(text), CLOCK_PATTERN, 0)


def minutes_of_match(match: Column | str) -> Column:
    """Minutes of a :func:`clock_match` result, with plain string cuts."""
    m = col(match)
    return F.when(
        m != "", F.substring_index(m, ":", 1).cast("int") * 60 + F.substring(m, -2, 2).cast("int")
    )


def clock_minutes(text: Column | str) -> Column:
    """Minutes since midnight of an H:MM / HH:MM clock; '25:14' gives 1514.

    Where one projection needs several clock values, select
    :func:`clock_match` first and apply :func:`minutes_of_match` in the next
    projection, so the pattern runs once per cell.
    """
    return minutes_of_match(clock_match(text))


def clock_minutes_in_day(text: Column | str) -> Column:
    """Like :func:`clock_minutes`, but NULL when the hour is above 23."""
    m = clock_minutes(text)
    return F.when(m < MINUTES_PER_DAY, m)


def hour_of_day(minutes: Column | str) -> Column:
    """Hour bucket 0 to 23 of a minute count, wrapping past midnight."""
    return F.pmod(F.floor(col(minutes) / 60), 24).cast("int")


def two_digits(n: Column) -> Column:
    """A non-negative number as text, zero-padded to at least two digits."""
    return F.when(n < 10, F.concat(F.lit("0"), n.cast("string"))).otherwise(n.cast("string"))


def format_clock(minutes: Column | str) -> Column:
    """Zero-padded HH:MM of a non-negative minute count; the hour may exceed
    23. Plain string padding, far cheaper per row than a format string."""
    m = col(minutes)
    return F.concat(two_digits(F.floor(m / 60)), F.lit(":"), two_digits(F.pmod(m, F.lit(60))))


def wrap_day(minutes: Column | str) -> Column:
    """Minutes modulo one day, in 0 to 1439."""
    return F.pmod(col(minutes), F.lit(MINUTES_PER_DAY))


def delay_category(delay: Column | str, null_is_long: bool = True) -> Column:
    """On Time (<= 0), Short (<= 10), Medium (<= 20) or Long Delay.

    With ``null_is_long`` a NULL delay falls through to 'Long Delay', as the
    legacy job's chained conditions do; otherwise it stays NULL.
    """
    d = col(delay)
    chain = F.when(d <= DELAY_BOUNDS[0], DELAY_CATEGORIES[0])
    chain = chain.when(d <= DELAY_BOUNDS[1], DELAY_CATEGORIES[1])
    chain = chain.when(d <= DELAY_BOUNDS[2], DELAY_CATEGORIES[2])
    if null_is_long:
        return chain.otherwise(DELAY_CATEGORIES[3])
    return chain.when(d.isNotNull(), DELAY_CATEGORIES[3])


def month_key(date: Column | str) -> Column:
    """Zero-padded YYYY_MM of a date, so text order is time order."""
    return F.date_format(col(date), "yyyy_MM")


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, for month arithmetic on YYYY_MM keys."""
    return year * 12 + month - 1


def month_key_index(key: Column | str) -> Column:
    """Month index of a YYYY_MM key."""
    k = col(key)
    return month_index(F.substring(k, 1, 4).cast("int"), F.substring(k, 6, 2).cast("int"))


def month_key_of_index(index: Column | str) -> Column:
    i = col(index)
    return F.format_string("%04d_%02d", F.floor(i / 12).cast("int"), (F.pmod(i, 12) + 1).cast("int"))
