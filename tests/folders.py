"""Where the test tables live: TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1 and odd."""

from __future__ import annotations

import os

TABLES = ("order_rows", "order_csv_lines", "tidy_orders", "value_aliases", "city_states")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)
