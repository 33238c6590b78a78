"""Column expressions (scalar functions) of the analytics jobs."""

from retailscope.functions.expressions import (
    SECONDS_PER_DAY,
    brand_flag,
    churn_label,
    epoch_seconds,
    floor_div,
    gender_flag,
    month_index,
    month_start,
    nan_to_null,
    product_category,
    product_season,
    seconds_to_days,
)

__all__ = [
    "SECONDS_PER_DAY",
    "brand_flag",
    "churn_label",
    "epoch_seconds",
    "floor_div",
    "gender_flag",
    "month_index",
    "month_start",
    "nan_to_null",
    "product_category",
    "product_season",
    "seconds_to_days",
]
