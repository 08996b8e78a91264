"""Column expressions shared by the operators; all run inside the JVM."""

from cohortclimate.functions.dates import compact_date, is_compact_date, in_compact_range
from cohortclimate.functions.numeric import (
    exp_or_null, ln_or_null, round_half_even, slice_text, sqrt_or_null, square_or_null,
    try_decimal,
)
from cohortclimate.functions.text import blank_to_null, digits_only, strip_space
from cohortclimate.functions.tails import f_upper_tail, t_two_sided

__all__ = [
    "compact_date", "is_compact_date", "in_compact_range", "exp_or_null", "ln_or_null",
    "round_half_even", "slice_text", "sqrt_or_null", "square_or_null", "try_decimal",
    "blank_to_null", "digits_only", "strip_space", "f_upper_tail", "t_two_sided",
]
