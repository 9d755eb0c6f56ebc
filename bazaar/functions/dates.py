"""Mixed-format date parsing as a short chain of strict, native expressions.

Accepted layouts, tried in this order (day first before month first):

    yyyy-M-d, yyyy/M/d, d/M/yyyy, d-M-yyyy, d.M.yyyy, M/d/yyyy, M-d-yyyy,
    d MMM yyyy, d-MMM-yyyy, d MMMM yyyy, MMM d, yyyy, MMMM d, yyyy,
    yyyy-M-d H:mm:ss

d and M have one or two digits, yyyy exactly four, MMM and MMMM are English
month names. The value is split once into its number and word tokens; each
layout family is recognised by one regular expression on the whole value,
and ``try_make_timestamp_ntz`` turns the tokens into a zone-less timestamp,
giving null for impossible dates such as 31/02. Layouts that share a shape
(d/M/yyyy and M/d/yyyy) are tried day first, so '04/03/2024' is 4 March
while '03/25/2024' still reads as 25 March. Nothing depends on the session
time zone and nothing raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaar.functions.text import col_of, null_if_missing, strip_whitespace

# English month names as Java's MMM and MMMM print them, in calendar order.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_D = "[0-9]{1,2}"
_Y = "[0-9]{4}"
_ABBR = "(?:" + "|".join(MONTH_ABBREVIATIONS) + ")"
_ANY_MONTH = "(?:" + "|".join(MONTH_ABBREVIATIONS + MONTH_NAMES) + ")"
_TIME = "[0-9]{1,2}:[0-9]{2}:[0-5][0-9]"

# Shape of each layout family; tokens are the value split at - / . : , and spaces.
YEAR_FIRST = f"^{_Y}-{_D}-{_D}$|^{_Y}/{_D}/{_D}$"
DAY_OR_MONTH_FIRST = f"^{_D}/{_D}/{_Y}$|^{_D}-{_D}-{_Y}$"
DAY_DOT_MONTH = rf"^{_D}\.{_D}\.{_Y}$"
DAY_MONTH_NAME = f"^{_D} {_ANY_MONTH} {_Y}$|^{_D}-{_ABBR}-{_Y}$"
MONTH_NAME_DAY = f"^{_ANY_MONTH} {_D}, {_Y}$"
YEAR_FIRST_TIME = f"^{_Y}-{_D}-{_D} {_TIME}$"
TOKEN_SEPARATORS = "[-/. :,]+"


def _month_number(text: Column) -> Column:
    numbers = {}
    for i, (abbr, name) in enumerate(zip(MONTH_ABBREVIATIONS, MONTH_NAMES), start=1):
        numbers[abbr] = i
        numbers[name] = i  # 'May' is both; the dict keeps one entry
    entries = [e for k, v in numbers.items() for e in (F.lit(k), F.lit(v))]
    return F.try_element_at(F.create_map(*entries), text)


def _ts(y: Column, m: Column, d: Column, hh=None, mm=None, ss=None) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(y, m, d, hh if hh is not None else zero, mm if mm is not None else zero, ss if ss is not None else zero)


def parse_mixed_date(c: str | Column) -> Column:
    """Parse a date written in any accepted layout into a zone-less timestamp.

    The value is trimmed of white space first. Impossible dates, two-digit
    years, junk, null and missing tokens give null.
    """
    value = strip_whitespace(null_if_missing(col_of(c)))
    tokens = F.split(value, TOKEN_SEPARATORS)

    def num(i: int) -> Column:
        return F.element_at(tokens, i).try_cast("int")

    def name(i: int) -> Column:
        return _month_number(F.element_at(tokens, i))

    return (
        F.when(value.rlike(YEAR_FIRST), _ts(num(1), num(2), num(3)))
        .when(value.rlike(DAY_OR_MONTH_FIRST), F.coalesce(_ts(num(3), num(2), num(1)), _ts(num(3), num(1), num(2))))
        .when(value.rlike(DAY_DOT_MONTH), _ts(num(3), num(2), num(1)))
        .when(value.rlike(DAY_MONTH_NAME), _ts(num(3), name(2), num(1)))
        .when(value.rlike(MONTH_NAME_DAY), _ts(num(3), name(1), num(2)))
        .when(value.rlike(YEAR_FIRST_TIME), _ts(num(1), num(2), num(3), num(4), num(5), num(6)))
    )


def month_key(c: str | Column) -> Column:
    """A timestamp's calendar month as 'yyyy-MM' text."""
    return F.date_format(col_of(c), "yyyy-MM")
