"""Shared column expressions and consecutive-id assignment."""

from cinedine.functions.expressions import (
    as_exact,
    tdiv,
    popularity_tier,
    cost_action,
    year_age,
    exact_age,
    distinct_by,
)
from cinedine.functions.ordering import assign_consecutive_ids, max_before, rank_within, running_total

__all__ = [
    "as_exact",
    "tdiv",
    "popularity_tier",
    "cost_action",
    "year_age",
    "exact_age",
    "distinct_by",
    "assign_consecutive_ids",
    "rank_within",
    "max_before",
    "running_total",
]
