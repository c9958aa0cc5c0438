"""Reusable distributed operators composed from DataFrame primitives."""

from churnforge.operators.dedupe import latest_per_key
from churnforge.operators.ranking import (
    rank_within_top,
    rows_ranked_at_most,
    values_strictly_greater,
    with_global_row_number,
    with_ntile,
)
from churnforge.operators.shares import with_running_share, with_share_of_total, with_totals
from churnforge.operators.windows import months_seeing_event

__all__ = [
    "latest_per_key",
    "months_seeing_event",
    "rank_within_top",
    "rows_ranked_at_most",
    "values_strictly_greater",
    "with_global_row_number",
    "with_ntile",
    "with_running_share",
    "with_share_of_total",
    "with_totals",
]
