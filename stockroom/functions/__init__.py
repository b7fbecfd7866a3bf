"""Column expressions shared by the reports and loads. All are JVM built-ins."""

from stockroom.functions.calendar import (
    completed_years,
    month_name,
    strict_date,
)
from stockroom.functions.money import money, whole_pounds
from stockroom.functions.text import (
    age_band,
    digits_to_long,
    fold_gender,
    stored_length,
)

__all__ = [
    "age_band",
    "completed_years",
    "digits_to_long",
    "fold_gender",
    "money",
    "month_name",
    "stored_length",
    "strict_date",
    "whole_pounds",
]
