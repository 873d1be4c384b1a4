"""Column expressions shared by every report: money, dates, text and bands."""
from tillroll.functions.dates import calendar_parts, sale_day, stated_day
from tillroll.functions.money import (
    MONEY_TYPE,
    clean_amount,
    is_valid_sale,
    money_avg,
    money_sum,
    money_units,
    round_cents,
    units_to_money,
    units_total,
)
from tillroll.functions.text import bare_text, csv_safe_text, label, tsv_safe_text

__all__ = [
    "MONEY_TYPE",
    "bare_text",
    "calendar_parts",
    "clean_amount",
    "csv_safe_text",
    "is_valid_sale",
    "label",
    "money_avg",
    "money_sum",
    "money_units",
    "round_cents",
    "sale_day",
    "stated_day",
    "tsv_safe_text",
    "units_to_money",
    "units_total",
]
