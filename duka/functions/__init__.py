"""Column expressions.  Everything here returns a Column and runs inside Spark's codegen."""

from duka.functions.columns import (
    customer_key,
    is_number,
    money_overflows,
    na_to_null,
    parse_sale_time,
    revenue_band,
    round_money,
)
from duka.functions.calendar import calendar_parts, day_name, month_name
from duka.functions.exact import exact_mean, exact_share

__all__ = [
    "calendar_parts",
    "customer_key",
    "day_name",
    "exact_mean",
    "exact_share",
    "is_number",
    "money_overflows",
    "month_name",
    "na_to_null",
    "parse_sale_time",
    "revenue_band",
    "round_money",
]
