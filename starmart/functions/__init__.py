"""Column expressions shared by the models and reports."""

from starmart.functions.columns import (
    calendar_columns,
    days_between,
    haversine_km,
    hours_between,
    key_text,
    money,
    money_sql,
    month_start,
    seconds_between,
    strict_cast,
    wall_clock,
    wall_clock_sql,
)

__all__ = [
    "calendar_columns", "days_between", "haversine_km", "hours_between", "key_text", "money", "money_sql",
    "month_start", "seconds_between", "strict_cast", "wall_clock", "wall_clock_sql",
]
