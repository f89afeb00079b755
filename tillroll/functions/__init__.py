"""Column expressions shared by the operators: text cleaning, parsing and exact money."""

from tillroll.functions.money import (
    checked_decimal,
    checked_int,
    div_round_half_away,
    line_amount,
)
from tillroll.functions.text import (
    clean_country,
    clean_description,
    is_return,
    is_stock_item,
    parse_customer_id,
    sale_date,
)

__all__ = [
    "checked_decimal",
    "checked_int",
    "clean_country",
    "clean_description",
    "div_round_half_away",
    "is_return",
    "is_stock_item",
    "line_amount",
    "parse_customer_id",
    "sale_date",
]
