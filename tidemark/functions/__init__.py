"""Column expressions shared by the jobs."""

from tidemark.functions.numbers import nan_to_null, ratio, round_half_even
from tidemark.functions.text import (
    digits_or_null,
    empty_to_null,
    is_blank,
    not_blank,
    numeric_or_null,
)
from tidemark.functions.times import clock_minutes, hour_of, strict_date, strict_timestamp

__all__ = [
    "clock_minutes", "digits_or_null", "empty_to_null", "hour_of", "is_blank", "nan_to_null",
    "not_blank", "numeric_or_null", "ratio", "round_half_even", "strict_date", "strict_timestamp",
]
