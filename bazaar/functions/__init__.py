"""Column expressions for cleaning raw order values (text, numbers, dates)."""

from bazaar.functions.dates import month_key, parse_mixed_date
from bazaar.functions.numbers import (
    cents_to_amount,
    coerce_number,
    extract_number,
    round_even,
    to_cents,
    within,
)
from bazaar.functions.text import (
    MISSING_TOKENS,
    is_missing,
    match_key,
    normalize_whitespace,
    null_if_missing,
)

__all__ = [
    "MISSING_TOKENS",
    "cents_to_amount",
    "coerce_number",
    "extract_number",
    "is_missing",
    "match_key",
    "month_key",
    "normalize_whitespace",
    "null_if_missing",
    "parse_mixed_date",
    "round_even",
    "to_cents",
    "within",
]
