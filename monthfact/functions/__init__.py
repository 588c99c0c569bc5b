"""Column expressions shared by the operators; all are Spark built-ins."""

from monthfact.functions.columns import (
    add_months,
    adjust_amount,
    cents,
    exact_amount,
    file_month_of,
    file_name_of,
    first_name,
    folder_of,
    infer_gender,
    month_index,
    month_start,
    parse_code,
    plain_name,
    total_cents,
    valid_month,
)

__all__ = [
    "add_months",
    "adjust_amount",
    "cents",
    "exact_amount",
    "file_month_of",
    "file_name_of",
    "first_name",
    "folder_of",
    "infer_gender",
    "month_index",
    "month_start",
    "parse_code",
    "plain_name",
    "total_cents",
    "valid_month",
]
