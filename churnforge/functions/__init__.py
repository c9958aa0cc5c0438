"""Column-expression helpers (pure Spark SQL expressions, codegen friendly)."""

from churnforge.functions.dates import (
    calendar_month_diff,
    full_months_between,
    month_index,
    month_start,
    months_part_of_age,
    utc_date,
)
from churnforge.functions.numeric import (
    mean_rounded,
    pct,
    round_div,
    round_half_away,
)
from churnforge.functions.text import normalise_theme, word_initcap, yes_flag

__all__ = [
    "calendar_month_diff",
    "full_months_between",
    "mean_rounded",
    "month_index",
    "month_start",
    "months_part_of_age",
    "normalise_theme",
    "pct",
    "round_div",
    "round_half_away",
    "utc_date",
    "word_initcap",
    "yes_flag",
]
