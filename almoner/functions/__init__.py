"""Column expressions shared by the operators: validity rules, exact money sums, rounding, bands."""

from almoner.functions.columns import (
    AGE_BANDS,
    MAX_AMOUNT,
    age_group,
    clock_seconds,
    days_between,
    first_by_order,
    is_valid_amount,
    money_sum,
    percent,
    round2,
    seconds_sum_hours,
)

__all__ = ["AGE_BANDS", "MAX_AMOUNT", "age_group", "clock_seconds", "days_between", "first_by_order",
           "is_valid_amount", "money_sum", "percent", "round2", "seconds_sum_hours"]
