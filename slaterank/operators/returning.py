"""What users who come back did with each displayed item in earlier sessions.

Earlier means before the target's time in any other session of the user, so a lookup is an
as-of join. It is done with running totals: actions and candidates of one (user, item) are
sorted by time together, and each candidate reads the totals that stand before it. Work
grows with the number of actions, not with its square, however busy a user is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slaterank.functions.kernels import CLICKOUT, ITEM_ACTIONS


def _earlier_sessions(log: DataFrame, targets: DataFrame) -> DataFrame:
    """Targets with the number of the user's other sessions that began before them."""
    begun = log.groupBy("user_id", "session_id").agg(F.min("timestamp").alias("timestamp"))
    rows = begun.select("*", F.lit(1).alias("begins")).unionByName(
        targets.select("*", F.lit(0).alias("begins")), allowMissingColumns=True
    )
    before = Window.partitionBy("user_id").orderBy("timestamp", "begins")
    own = Window.partitionBy("user_id", "session_id").orderBy("timestamp", "begins")
    # At one time targets come first, so all that stands before one is earlier.
    counted = rows.withColumn("earlier_sessions", F.sum("begins").over(before) - F.sum("begins").over(own))
    return counted.where("begins = 0").drop("begins")


def earlier_session_history(log: DataFrame) -> DataFrame:
    """One row per candidate of the prepared ``log`` with the user's earlier dealings.

    Actions of the target's own session, and those at or after its time, do not count.
    """
    targets = log.where("is_y = 1").select("user_id", "session_id", "step", "timestamp", "impression_list")
    candidates = _earlier_sessions(log.select("user_id", "session_id", "timestamp"), targets).select(
        "user_id", "session_id", "step", "timestamp", "earlier_sessions",
        F.posexplode("impression_list").alias("position", "item"),
    )
    is_item = F.col("action_type").isin(*ITEM_ACTIONS) & F.col("reference").isNotNull()
    actions = log.where(is_item).select(
        "user_id", "session_id", "timestamp",
        F.col("reference").alias("item"),
        F.lit(1).alias("acts"),
        (F.col("action_type") == CLICKOUT).cast("int").alias("clicks"),
    )
    rows = candidates.select("*", F.lit(0).alias("acts"), F.lit(0).alias("clicks")).unionByName(
        actions, allowMissingColumns=True
    )
    order = ["timestamp", "acts", "session_id"]
    by_item = Window.partitionBy("user_id", "item").orderBy(*order)
    so_far = by_item.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_item.rowsBetween(Window.unboundedPreceding, -1)
    own = Window.partitionBy("user_id", "item", "session_id").orderBy(*order)
    own = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    action = F.when(F.col("acts") == 1, F.struct("session_id", "timestamp"))
    rows = rows.withColumn("latest", F.last(action, ignorenulls=True).over(before))
    # Where the session changes, the action before is the latest of another session.
    changed = (F.col("acts") == 1) & (F.col("latest.session_id") != F.col("session_id"))
    other = F.last(F.when(changed, F.col("latest.timestamp")), ignorenulls=True).over(so_far)
    rows = rows.withColumns(
        {
            "item_actions": F.sum("acts").over(so_far) - F.sum("acts").over(own),
            "item_clicks": F.sum("clicks").over(so_far) - F.sum("clicks").over(own),
            "other": other,
        }
    )
    is_other = F.col("latest.session_id") != F.col("session_id")
    latest = F.when(is_other, F.col("latest.timestamp")).otherwise(F.col("other"))
    return rows.where("acts = 0").select(
        "session_id", "step", "position", "earlier_sessions", "item_actions", "item_clicks",
        (F.col("timestamp") - latest).alias("seconds_since"),
    )
