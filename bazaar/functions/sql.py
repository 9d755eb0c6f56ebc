"""The column rules of this package written as SQL text for DuckDB.

Each query that can be stated in SQL keeps an SQL twin beside its code;
these builders give the twins the same missing tokens, white space, match
keys, number and date rules as the Spark expressions, so both engines read
a raw value the same way.
"""

from __future__ import annotations

from bazaar.functions.dates import (
    DAY_DOT_MONTH,
    DAY_MONTH_NAME,
    DAY_OR_MONTH_FIRST,
    MONTH_ABBREVIATIONS,
    MONTH_NAME_DAY,
    MONTH_NAMES,
    TOKEN_SEPARATORS,
    YEAR_FIRST,
    YEAR_FIRST_TIME,
)
from bazaar.functions.numbers import FIRST_NUMBER, PLAIN_NUMBER
from bazaar.functions.text import MISSING_TOKENS, WHITESPACE_RUN


def quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


TOKENS = "(" + ", ".join(quote(t) for t in MISSING_TOKENS) + ")"


def null_if_missing(x: str) -> str:
    return f"(CASE WHEN {x} IN {TOKENS} THEN NULL ELSE {x} END)"


def is_missing(x: str) -> str:
    return f"({x} IS NULL OR {x} IN {TOKENS})"


def normalize(x: str) -> str:
    return f"trim(regexp_replace({null_if_missing(x)}, {quote(WHITESPACE_RUN)}, ' ', 'g'), ' ')"


def match_key(x: str) -> str:
    return f"lower({normalize(x)})"


def strip(x: str) -> str:
    run = WHITESPACE_RUN
    return f"regexp_replace({x}, {quote('^' + run + '|' + run + '$')}, '', 'g')"


def extract_number(x: str) -> str:
    found = f"regexp_extract(replace({null_if_missing(x)}, ',', ''), {quote(FIRST_NUMBER)}, 0)"
    return f"TRY_CAST(NULLIF({found}, '') AS DOUBLE)"


def coerce_number(x: str) -> str:
    s = strip(null_if_missing(x))
    return f"(CASE WHEN regexp_full_match({s}, {quote(PLAIN_NUMBER)}) THEN TRY_CAST({s} AS DOUBLE) END)"


def within(x: str, lo: float, hi: float) -> str:
    return f"(CASE WHEN {x} BETWEEN {lo!r} AND {hi!r} THEN {x} END)"


def round_even(x: str, digits: int) -> str:
    if digits == 0:
        return f"round_even(({x})::DOUBLE, 0)"
    scale = float(10**digits)
    return f"(round_even(({x})::DOUBLE * {scale!r}, 0) / {scale!r})"


def to_cents(x: str) -> str:
    return f"CAST(round_even(({x})::DOUBLE * 100.0, 0) AS BIGINT)"


def _month(tok: str) -> str:
    cases = " ".join(
        f"WHEN {tok} IN ({quote(a)}, {quote(n)}) THEN {i}" for i, (a, n) in enumerate(zip(MONTH_ABBREVIATIONS, MONTH_NAMES), 1)
    )
    return f"(CASE {cases} END)"


def _ts(y: str, m: str, d: str, hh: str = "0", mi: str = "0", ss: str = "0") -> str:
    text = f"printf('%04d-%02d-%02d %02d:%02d:%02d', {y}, {m}, {d}, {hh}, {mi}, {ss})"
    ok = f"({m} BETWEEN 1 AND 12 AND {d} BETWEEN 1 AND 31 AND {hh} BETWEEN 0 AND 23 AND {mi} BETWEEN 0 AND 59 AND {ss} BETWEEN 0 AND 59)"
    return f"(CASE WHEN {ok} AND TRY_CAST(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE) IS NOT NULL THEN TRY_CAST({text} AS TIMESTAMP) END)"


def parse_date(x: str) -> str:
    """The mixed-format date rule; ``x`` is a raw text column.

    The trimmed value ``v`` and its tokens ``tok`` are computed once in a
    one-row subquery and referred to by name.
    """
    v_expr = strip(null_if_missing(x))

    def n(i: int) -> str:
        return f"TRY_CAST(tok[{i}] AS INTEGER)"

    def name(i: int) -> str:
        return _month(f"tok[{i}]")

    body = (
        f"CASE WHEN regexp_full_match(v, {quote(YEAR_FIRST)}) THEN {_ts(n(1), n(2), n(3))} "
        f"WHEN regexp_full_match(v, {quote(DAY_OR_MONTH_FIRST)}) THEN coalesce({_ts(n(3), n(2), n(1))}, {_ts(n(3), n(1), n(2))}) "
        f"WHEN regexp_full_match(v, {quote(DAY_DOT_MONTH)}) THEN {_ts(n(3), n(2), n(1))} "
        f"WHEN regexp_full_match(v, {quote(DAY_MONTH_NAME)}) THEN {_ts(n(3), name(2), n(1))} "
        f"WHEN regexp_full_match(v, {quote(MONTH_NAME_DAY)}) THEN {_ts(n(3), name(1), n(2))} "
        f"WHEN regexp_full_match(v, {quote(YEAR_FIRST_TIME)}) THEN {_ts(n(1), n(2), n(3), n(4), n(5), n(6))} END"
    )
    return (
        f"(SELECT {body} FROM (SELECT v, string_split_regex(v, {quote(TOKEN_SEPARATORS)}) AS tok "
        f"FROM (SELECT {v_expr} AS v)))"
    )


def vocabulary_lookup(x: str, vocabulary: str, alias_view: str = "value_aliases") -> str:
    """Canonical label of raw value ``x`` through the vocabulary, as a scalar subquery."""
    return (
        f"(SELECT min(va.canonical) FROM {alias_view} va "
        f"WHERE va.vocabulary = {quote(vocabulary)} AND va.alias = {match_key(x)})"
    )


def mode_of(source: str, key: str | None, col: str, out: str = "v") -> str:
    """Most frequent non-null ``col`` per ``key`` (or table-wide), smallest on ties."""
    k = f"{key}, " if key else ""
    part = f"PARTITION BY {key}" if key else ""
    where = f"WHERE {col} IS NOT NULL" + (f" AND {key} IS NOT NULL" if key else "")
    return (
        f"SELECT {k}{col} AS {out}, _n AS {out}_rows FROM (SELECT {k}{col}, count(*) AS _n, "
        f"row_number() OVER ({part} ORDER BY count(*) DESC, {col}) AS _rn FROM {source} {where} GROUP BY {k}{col}) WHERE _rn = 1"
    )


def quantile_of(source: str, key: str | None, col: str, q: float, out: str = "v") -> str:
    """Exact linearly interpolated quantile: (ceil - pos) * lo + (pos - floor) * hi at pos = q (n - 1)."""
    k = f"{key}, " if key else ""
    part = f"PARTITION BY {key}" if key else ""
    where = f"WHERE {col} IS NOT NULL" + (f" AND {key} IS NOT NULL" if key else "")
    ranked = (
        f"SELECT {k}{col}, row_number() OVER ({part} ORDER BY {col}) - 1 AS _r, "
        f"CAST({float(q)!r} AS DOUBLE) * (count(*) OVER ({part}) - 1) AS _pos FROM {source} {where}"
    )
    picked = (
        f"SELECT {k}max(_pos) AS _pos, max(CASE WHEN _r = floor(_pos) THEN {col} END)::DOUBLE AS _lo, "
        f"max(CASE WHEN _r = ceil(_pos) THEN {col} END)::DOUBLE AS _hi FROM ({ranked})" + (f" GROUP BY {key}" if key else "")
    )
    value = "CASE WHEN ceil(_pos) = floor(_pos) THEN _lo ELSE (ceil(_pos) - _pos) * _lo + (_pos - floor(_pos)) * _hi END"
    return f"SELECT {k}{value} AS {out} FROM ({picked})"


def median_of(source: str, key: str | None, col: str, out: str = "v") -> str:
    return quantile_of(source, key, col, 0.5, out)
