"""Column expressions shared by the cleaning, modelling and report jobs."""

from tidewell.functions.scalars import (
    MONTH_ABBREVIATIONS,
    RATING_BANDS,
    file_city,
    file_country,
    month_number,
    month_start,
    nan_to_null,
    rating_band,
    read_number,
    round_half_up,
    two_digit_month,
    valid_year_month,
    whole_number,
    year_month,
)

__all__ = [
    "MONTH_ABBREVIATIONS", "RATING_BANDS", "file_city", "file_country", "month_number",
    "month_start", "nan_to_null", "rating_band", "read_number", "round_half_up",
    "two_digit_month", "valid_year_month", "whole_number", "year_month",
]
