"""Text column expressions: missing tokens, white space and match keys.

Everything here is a plain Spark ``Column`` expression, so it runs inside
whole-stage code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 exact, case-sensitive strings that a CSV export uses for "no value".
# Padded forms (' NA') and other words ('-', 'unknown') are deliberately not in
# the list: they are data, and later checks reject them for their own reasons.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Unicode white space as Python's str.isspace() sees it: tab, line feed,
# vertical tab, form feed, carriage return, U+001C..U+001F, space, U+0085,
# U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# Java's plain \s misses most of these, so the class is spelled out.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
WHITESPACE_RUN = WHITESPACE_CLASS + "+"
# The same characters as a plain string, for character-wise translation.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the raw value is null or one of the missing-value tokens."""
    c = col_of(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_if_missing(c: str | Column) -> Column:
    """The raw value, or null when it is null or a missing token."""
    c = col_of(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def normalize_whitespace(c: str | Column) -> Column:
    """Trim and collapse every run of white space into one space.

    Case, accents and zero-width characters are kept. Null and missing
    tokens give null; a value made only of white space gives ''. Every
    white-space character is first mapped to a space with ``translate`` (a
    per-character table lookup); the regular expression that collapses
    runs only runs on values that hold two spaces in a row.
    """
    spaced = F.translate(null_if_missing(c), WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))
    collapsed = F.when(spaced.contains("  "), F.regexp_replace(spaced, " {2,}", " ")).otherwise(spaced)
    return F.trim(collapsed)


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space only (inner runs are kept).

    The regular expression only runs on values that start or end with white
    space; others are returned as they are.
    """
    chars = list(WHITESPACE_CHARS)
    edged = F.substring(c, 1, 1).isin(*chars) | F.substring(c, -1, 1).isin(*chars)
    return F.when(edged, F.regexp_replace(c, "^" + WHITESPACE_RUN + "|" + WHITESPACE_RUN + "$", "")).otherwise(c)


def simple_lower(c: Column) -> Column:
    """Lower-case by Unicode's simple (one to one) case mapping.

    Java's lower-casing applies two context rules of the full mapping:
    U+0130 becomes two characters and a word-final capital sigma becomes
    U+03C2. Mapping those two letters first gives the simple mapping.
    """
    return F.lower(F.translate(c, "İΣ", "iσ"))


def match_key(c: str | Column) -> Column:
    """Lower-case, white-space-normalised key used to look values up."""
    return simple_lower(normalize_whitespace(c))
