"""Column expressions shared by the jobs. All are built-in Spark SQL
functions, so they run inside whole-stage code generation."""

from ledgerloom.functions.text import (
    full_name, like_ci, sex_code, text_key, trimmed_key, is_female_title)
from ledgerloom.functions.money import currency_text, round_to_scale, to_scale0
from ledgerloom.functions.formats import date_text, digit_mask, hash_rank, ntz_literal

__all__ = [
    "full_name", "like_ci", "sex_code", "text_key", "trimmed_key",
    "is_female_title", "currency_text", "round_to_scale", "to_scale0",
    "date_text", "digit_mask", "hash_rank", "ntz_literal",
]
