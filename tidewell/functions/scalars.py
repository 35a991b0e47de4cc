"""Scalar column functions.

All of these are built from `pyspark.sql.functions`, so they stay inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month header names of the weather files, in calendar order (Jan = 1).
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Rating bands of the dashboard, checked top to bottom; the dashes are U+2013.
RATING_BANDS = [
    ("Excellent (4.5–5.0)", 4.5),
    ("Good (4.0–4.49)", 4.0),
    ("Average (3.0–3.99)", 3.0),
]
RATING_UNRATED = "Unrated"
RATING_LOW = "Low (<3.0)"

# A plain decimal number, optionally signed and with an exponent; this is
# what a spreadsheet cell or CSV field must look like to count as numeric.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

YEAR_MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values pass through."""
    return F.nanvl(c, F.lit(None).cast("double"))


def read_number(c: Column) -> Column:
    """Text that reads as a decimal number, as a double; anything else is null.

    Placeholders such as '..', words and empty cells give null.
    """
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def whole_number(c: Column) -> Column:
    """Identifier text as an exact BIGINT, or null.

    '123.0' is 123 and an 18-digit id keeps every digit because the text is
    parsed as a decimal, never through a double. Fractional, empty,
    non-numeric and out-of-range text is null.
    """
    d = c.try_cast("decimal(38,18)")
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def file_country(file_name: Column) -> Column:
    """First underscore-separated part of a `<country>_<city>_<rest>` file name."""
    return F.try_element_at(F.split(file_name, "_", 3), F.lit(1))


def file_city(file_name: Column) -> Column:
    """Second underscore-separated part of a `<country>_<city>_<rest>` file name."""
    return F.try_element_at(F.split(file_name, "_", 3), F.lit(2))


def year_month(c: Column) -> Column:
    """First seven characters of a date text ('2019-01-01' gives '2019-01')."""
    return F.substring(c, 1, 7)


def valid_year_month(c: Column) -> Column:
    """True when the text is exactly a 'YYYY-MM' month."""
    return F.coalesce(c.rlike(YEAR_MONTH_PATTERN), F.lit(False))


def month_start(c: Column) -> Column:
    """First day of a 'YYYY-MM' month; null for anything else."""
    return F.when(valid_year_month(c), F.try_to_date(F.concat(c, F.lit("-01")), "yyyy-MM-dd"))


def month_number(c: Column) -> Column:
    """'Jan'..'Dec' to 1..12, case-sensitively; other text is null."""
    pairs = []
    for i, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        pairs += [F.lit(name), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), c)


def two_digit_month(c: Column) -> Column:
    """Month number formatted '01'..'12'; null stays null."""
    return F.lpad(c.cast("string"), 2, "0")


def rating_band(rating: Column) -> Column:
    """Dashboard rating band; the first matching rule wins."""
    expr = None
    for label, floor in RATING_BANDS:
        expr = F.when(rating >= floor, label) if expr is None else expr.when(rating >= floor, label)
    return expr.when(rating.isNull(), RATING_UNRATED).otherwise(RATING_LOW)


def round_half_up(c: Column, scale: int, decimal_input: bool = False) -> Column:
    """Round to `scale` places, halves away from zero, as DECIMAL(38, scale).

    A double is first cut to 15 significant digits, as converting it to
    NUMERIC does: 0.285 gives 0.29 although the double is slightly less, and
    0.2849999999996 gives 0.28.
    """
    if decimal_input:
        return F.round(c, scale).cast(f"decimal(38,{scale})")
    digits = F.format_string("%.14e", c.cast("double"))
    cut = F.coalesce(digits.try_cast("decimal(38,18)"), digits.try_cast(f"decimal(38,{scale})"))
    return F.round(cut, scale).cast(f"decimal(38,{scale})")
