"""Column expressions shared by the reports: names, dates and exact rounding."""

from encore.functions.dates import day, minus_months, minus_years, month_start
from encore.functions.numeric import mean_half_up, money, percent_half_up, ratio_half_up

__all__ = [
    "day",
    "mean_half_up",
    "minus_months",
    "minus_years",
    "money",
    "month_start",
    "percent_half_up",
    "ratio_half_up",
]
