"""Retail order schema: column lists, valid ranges, bands and vocabularies.

The generic operators take these as arguments; only the retail jobs in
``bazaar.plans`` bind them together.
"""

from __future__ import annotations

# The 19 raw columns of an order export, in the export's standard order.
RAW_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_name",
    "gender",
    "age",
    "city",
    "state",
    "customer_tier",
    "signup_date",
    "order_date",
    "product_name",
    "product_category",
    "quantity",
    "unit_price",
    "discount_pct",
    "payment_method",
    "channel",
    "rating",
    "returned",
)

# Columns the loader adds; they never take part in row equality.
BOOKKEEPING_COLUMNS = ("_seq", "source_file", "batch_id", "ingested_at")

# Free-text names: white space is normalised, case kept.
NAME_COLUMNS = ("customer_name", "product_name")

# Categorical columns mapped through the vocabulary of the same name.
CATEGORY_COLUMNS = (
    "gender",
    "city",
    "state",
    "customer_tier",
    "product_category",
    "payment_method",
    "channel",
)
FLAG_COLUMN = "returned"
KEY_COLUMNS = CATEGORY_COLUMNS + (FLAG_COLUMN,)

DATE_COLUMNS = ("signup_date", "order_date")

# Inclusive valid range of each numeric column, checked before rounding.
NUMERIC_RANGES = {
    "age": (18.0, 70.0),
    "quantity": (1.0, 10.0),
    "unit_price": (100.0, 15000.0),
    "discount_pct": (0.0, 40.0),
    "rating": (1.0, 5.0),
}
NUMERIC_COLUMNS = tuple(NUMERIC_RANGES)

# Decimal places kept after validation; None means "round to a whole count".
ROUNDING = {"age": 0, "quantity": 0, "unit_price": 2, "discount_pct": 2, "rating": 1}
INTEGER_COLUMNS = ("age", "quantity")

# Left-closed age bands: (lower bound, label); the last band ends at 71.
AGE_BANDS = ((18, "18-24"), (25, "25-34"), (35, "35-44"), (45, "45-54"), (55, "55-70"))
AGE_BANDS_END = 71

# Order lines lacking any of these are dropped after imputation.
REQUIRED_COLUMNS = ("order_id", "customer_id", "order_date", "signup_date")

# The 24 columns of the clean order table, in output order.
CLEAN_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_name",
    "gender",
    "age",
    "city",
    "state",
    "customer_tier",
    "signup_date",
    "order_date",
    "product_name",
    "product_category",
    "quantity",
    "unit_price",
    "discount_pct",
    "payment_method",
    "channel",
    "rating",
    "returned",
    "gross_amount",
    "discount_amount",
    "net_amount",
    "age_group",
    "order_month",
)
DERIVED_COLUMNS = ("gross_amount", "discount_amount", "net_amount", "age_group", "order_month")

# The eight numeric columns summarised by the analysis jobs.
ANALYSIS_NUMERIC_COLUMNS = (
    "age",
    "quantity",
    "unit_price",
    "discount_pct",
    "rating",
    "gross_amount",
    "discount_amount",
    "net_amount",
)
