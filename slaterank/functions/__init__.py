"""Column-level building blocks shared by the operators."""

from slaterank.functions.kernels import (
    ACTION_CODES,
    ITEM_ACTIONS,
    VIEW_ACTIONS,
    avg_rank,
    count_if,
    safe_div,
    split_pipe,
)

__all__ = [
    "ACTION_CODES",
    "ITEM_ACTIONS",
    "VIEW_ACTIONS",
    "avg_rank",
    "count_if",
    "safe_div",
    "split_pipe",
]
