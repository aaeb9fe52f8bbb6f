"""Column expressions used across the trip jobs. All are built-in Spark expressions (no Python UDFs),
so they stay inside whole-stage code generation."""

from tripwise.functions.columns import (
    COMPANY_BY_LICENSE,
    company_name,
    day_of_month,
    day_of_week,
    day_type,
    epoch_micros,
    epoch_seconds,
    fee_flag,
    good_tip_label,
    is_missing,
    month_start,
    request_date,
    request_hour,
    request_month,
    request_time,
    request_year,
    source_month,
    tip_threshold,
    trip_minutes,
    wait_minutes,
    wait_seconds,
    whole_miles,
)

__all__ = [
    "COMPANY_BY_LICENSE",
    "company_name",
    "day_of_month",
    "day_of_week",
    "day_type",
    "epoch_micros",
    "epoch_seconds",
    "fee_flag",
    "good_tip_label",
    "is_missing",
    "month_start",
    "request_date",
    "request_hour",
    "request_month",
    "request_time",
    "request_year",
    "source_month",
    "tip_threshold",
    "trip_minutes",
    "wait_minutes",
    "wait_seconds",
    "whole_miles",
]
