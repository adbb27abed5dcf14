"""Column expressions for parsing CSV fields and formatting scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastelink.functions.numbers import is_finite

FIELD_PADDING = " \t\r"
WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
SIGNIFICANT_DIGITS = 12


def split_fields(line: Column) -> Column:
    """Split a line on commas, stripping whitespace and one pair of enclosing quotes per field."""

    def strip_quotes(field: Column) -> Column:
        content = F.substring(field, 2, F.length(field) - 2)
        return F.when(field.like('"%"'), content).otherwise(field)

    raw_fields = F.split(F.coalesce(line, F.lit("")), ",")
    trimmed = F.transform(
        raw_fields, lambda field: F.btrim(field, F.lit(FIELD_PADDING))
    )
    return F.transform(trimmed, strip_quotes)


def parse_id(field: Column) -> Column:
    """Parse optionally signed ASCII digits as a long. Return null if invalid or out of range."""
    return F.when(field.rlike(WHOLE_NUMBER), field.try_cast("long"))


def parse_rating(field: Column) -> Column:
    """Parse an ASCII decimal number as a double. Return null if invalid or non-finite."""
    number = field.try_cast("double")
    return F.when(field.rlike(DECIMAL_NUMBER) & is_finite(number), number)


def format_score(score: Column) -> Column:
    """Format a score to 12 significant digits, rounding half to even.

    Examples: `1.0`, `0.666666666667`, `2.5e-07`.
    """
    scientific = F.format_string("%.16e", score)
    mantissa = F.substring_index(scientific, "e", 1).try_cast("decimal(18, 16)")
    exponent = F.substring_index(scientific, "e", -1)
    rounded_str = F.concat(
        F.bround(mantissa, SIGNIFICANT_DIGITS - 1), F.lit("e"), exponent
    )
    rounded = F.coalesce(rounded_str.try_cast("double"), score)
    # Format with one extra digit so that a 12-digit integer keeps its trailing ".0".
    formatted = F.format_string(f"%.{SIGNIFICANT_DIGITS + 1}g", rounded)
    trimmed = F.regexp_replace(formatted, r"\.?0+(?=e)|(\.[0-9]+?)0+$", "$1")
    return F.when(score.isNotNull(), trimmed)
