"""Shared column expressions: action vocabularies, slate ranks, safe division.

All helpers return Spark ``Column`` objects built from ``pyspark.sql.functions``
so they stay inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# The ten action types of the click log and the short codes used in feature
# names, in the order the log's documentation lists them.
ACTION_CODES = {
    "clickout item": "co",
    "interaction item rating": "iir",
    "interaction item info": "iif",
    "interaction item image": "iii",
    "interaction item deals": "iid",
    "search for item": "sfi",
    "search for destination": "sfd",
    "search for poi": "sfp",
    "change of sort order": "coso",
    "filter selection": "fis",
}

CLICKOUT = "clickout item"

# Actions whose reference is an item id: five kinds of look at an item, plus
# the clickout itself.
VIEW_ACTIONS = (
    "interaction item rating",
    "interaction item info",
    "interaction item image",
    "interaction item deals",
    "search for item",
)
ITEM_ACTIONS = VIEW_ACTIONS + (CLICKOUT,)

# The regex that splits a pipe-delimited list; a bare '|' would split between
# characters.
PIPE = "[|]"

SECONDS_PER_DAY = 86_400


def split_pipe(col: str | Column) -> Column:
    """Split a pipe-delimited string into an array; NULL stays NULL."""
    return F.split(F.col(col) if isinstance(col, str) else col, PIPE)


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` holds (as an aggregate)."""
    return F.sum(F.when(cond, 1).otherwise(0))


def safe_div(num: Column, den: Column) -> Column:
    """Division that yields NULL instead of failing or giving inf on zero."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def is_item_action(action: str | Column = "action_type") -> Column:
    col = F.col(action) if isinstance(action, str) else action
    return col.isin(*ITEM_ACTIONS)


def avg_rank(value: str | Column, group: list[str], descending: bool = True) -> Column:
    """Rank of ``value`` inside ``group``, ties averaged, NULL for NULL.

    For 9, 5, 5, 1 it gives 1, 2.5, 2.5, 4. Each value is compared with all others of its
    group, so groups must be short, like slates. In return no order is needed, and any
    number of ranks share the one sort that brings the groups together.
    """
    v = F.col(value) if isinstance(value, str) else value

    def add(rank: Column, other: Column) -> Column:
        before = other > v if descending else other < v
        return rank + F.when(before, 1.0).when(other == v, 0.5).otherwise(0.0)

    values = F.collect_list(v).over(Window.partitionBy(*group))
    return F.when(v.isNotNull(), F.aggregate(values, F.lit(0.5), add))


def not_negative(value: Column) -> Column:
    """``value``, or 0 where it is negative; NULL stays NULL."""
    return F.when(value < 0, F.lit(0.0)).otherwise(value)
