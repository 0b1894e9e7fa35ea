"""Column expressions built from Spark's own functions, so they stay inside whole-stage codegen."""

from stadtlab.functions.numeric import bounded, decimal_number, exact_rounded_mean, exact_rounded_sum, is_decimal_text, round_half_away
from stadtlab.functions.text import clean_units, empty_to_null, first_word_label, join_list, strip_quotes
from stadtlab.functions.timecols import hour_label, month_start, parse_hour_stamp, parse_minute_stamp, wall_clock

__all__ = [
    "bounded",
    "clean_units",
    "decimal_number",
    "empty_to_null",
    "exact_rounded_mean",
    "exact_rounded_sum",
    "first_word_label",
    "hour_label",
    "is_decimal_text",
    "join_list",
    "month_start",
    "parse_hour_stamp",
    "parse_minute_stamp",
    "round_half_away",
    "strip_quotes",
    "wall_clock",
]
