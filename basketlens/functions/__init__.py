"""Column expressions shared by the operators."""

from basketlens.functions.calendar import (month_start, months_apart, utc_day, utc_hour,
                                           utc_hour_start, utc_weekday, week_start)
from basketlens.functions.categories import (FUNNEL_STEPS, clamp, delivery_bucket,
                                             delivery_bucket_rank, label_by_cuts, step_rank)
from basketlens.functions.measures import (aov, conditional_count, exact_money_sum, money_sum,
                                           order_value_measures, ratio)

__all__ = [
    "FUNNEL_STEPS", "aov", "clamp", "conditional_count", "delivery_bucket",
    "delivery_bucket_rank", "exact_money_sum", "label_by_cuts", "money_sum", "month_start",
    "months_apart", "order_value_measures", "ratio", "step_rank", "utc_day", "utc_hour",
    "utc_hour_start", "utc_weekday", "week_start",
]
