"""Log-wide item statistics: what the whole log says about each item.

The work is done in two aggregations. ``session_items`` reduces the annotated
log to one row per (session, reference); because the log is partitioned by
session, that aggregation needs no shuffle. ``item_stats`` then sums those
rows per item. Map-side partial aggregation means a hot item, shown in most
slates of a hot city, costs one partial row per task rather than one shuffled
row per action.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slaterank.functions.kernels import CLICKOUT, ITEM_ACTIONS, VIEW_ACTIONS, safe_div

# Short names of the six item actions, as used in feature names.
ITEM_ACTION_CODES = [
    ("co", "clickout item"),
    ("iid", "interaction item deals"),
    ("iii", "interaction item image"),
    ("iif", "interaction item info"),
    ("iir", "interaction item rating"),
    ("sfi", "search for item"),
]

# Flags for "the session did this to the item at some step".
INTERACTION_FLAGS = [
    ("iired", "interaction item rating"),
    ("iifed", "interaction item info"),
    ("iiied", "interaction item image"),
    ("iided", "interaction item deals"),
    ("sfied", "search for item"),
]


def _n(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def _sum(cond: Column, value: Column) -> Column:
    return F.sum(F.when(cond, value))


def session_items(annotated: DataFrame) -> DataFrame:
    """One row per (session_id, reference) with counts of what was done to it.

    Expects the output of ``sessions.annotate_actions``. Only rows with a
    non-NULL reference contribute.
    """
    hist = F.col("is_y") == 0
    a = F.col("action_type")
    item = a.isin(*ITEM_ACTIONS)
    hist_item = hist & item
    hist_click = hist & (a == CLICKOUT)
    gap_prev = F.col("gap_prev")
    gap_next = F.col("gap_next")
    aggs = [
        F.first("is_train").alias("is_train"),
        F.first("city").alias("city"),
        _n(hist_click).alias("hist_clicks"),
        _n(a == CLICKOUT).alias("all_clicks"),
        F.min(F.when(hist_click, F.col("step"))).alias("first_click_step"),
        _n(hist_item).alias("hist_item_n"),
        *[_n(hist & (a == t)).alias(f"{code}_n") for code, t in ITEM_ACTION_CODES],
        *[F.max((a == t).cast("int")).alias(name) for name, t in INTERACTION_FLAGS],
        _n((a != CLICKOUT) & F.col("reference").rlike("^[0-9]+$")).alias("numeric_n"),
        _n(hist & (a == "interaction item image")).alias("image_views"),
        _n(hist & a.isin(*VIEW_ACTIONS)).alias("any_views"),
        _n(hist_click & (F.col("session_rank") == 1)).alias("direct_clicks"),
        # Gaps from the previous action (positive only) and to the next one.
        _sum(hist_item & (gap_prev > 0), gap_prev).alias("gap_before_sum"),
        _n(hist_item & (gap_prev > 0)).alias("gap_before_n"),
        *[
            _sum(hist & (a == t) & (gap_prev > 0), gap_prev).alias(f"{code}_gap_before_sum")
            for code, t in ITEM_ACTION_CODES
        ],
        *[
            _n(hist & (a == t) & (gap_prev > 0)).alias(f"{code}_gap_before_n")
            for code, t in ITEM_ACTION_CODES
        ],
        _sum(hist_item & gap_next.isNotNull(), gap_next).alias("gap_after_sum"),
        _n(hist_item & gap_next.isNotNull()).alias("gap_after_n"),
        _sum(hist_click & gap_next.isNotNull(), gap_next).alias("click_gap_after_sum"),
        _n(hist_click & gap_next.isNotNull()).alias("click_gap_after_n"),
    ]
    return (
        annotated.filter(F.col("reference").isNotNull())
        .groupBy("session_id", "reference")
        .agg(*aggs)
    )


def item_stats(si: DataFrame) -> DataFrame:
    """Per item: clicks, action mix, gaps, direct clicks and dropout counts."""
    viewed = F.col("image_views") > 0
    viewed_any = F.col("any_views") > 0
    clicked = F.col("hist_clicks") > 0
    aggs = [
        F.sum("hist_clicks").alias("clicks"),
        F.sum("hist_item_n").alias("hist_item_n"),
        *[F.sum(f"{code}_n").alias(f"{code}_n") for code, _ in ITEM_ACTION_CODES],
        F.sum("gap_before_sum").alias("gap_before_sum"),
        F.sum("gap_before_n").alias("gap_before_n"),
        *[F.sum(f"{c}_gap_before_sum").alias(f"{c}_gap_before_sum") for c, _ in ITEM_ACTION_CODES],
        *[F.sum(f"{c}_gap_before_n").alias(f"{c}_gap_before_n") for c, _ in ITEM_ACTION_CODES],
        F.sum("gap_after_sum").alias("gap_after_sum"),
        F.sum("gap_after_n").alias("gap_after_n"),
        F.sum("click_gap_after_sum").alias("click_gap_after_sum"),
        F.sum("click_gap_after_n").alias("click_gap_after_n"),
        F.sum("direct_clicks").alias("nosearch_cnt"),
        _n(viewed & ~clicked).alias("image_dropouts"),
        _n(viewed).alias("image_sessions"),
        _n(viewed | clicked).alias("image_or_click"),
        _n(viewed_any & ~clicked).alias("view_dropouts"),
        _n(viewed_any).alias("view_sessions"),
        _n(viewed_any | clicked).alias("view_or_click"),
        _n(F.col("all_clicks") > 0).alias("click_sessions"),
    ]
    return si.groupBy(F.col("reference").alias("item")).agg(*aggs)


def item_gap_before(stats: DataFrame) -> DataFrame:
    """Mean positive gap from the previous action, overall and per item action."""
    cols = [
        safe_div(F.col("gap_before_sum"), F.col("gap_before_n")).alias("ref_elapsed_mean")
    ] + [
        safe_div(F.col(f"{c}_gap_before_sum"), F.col(f"{c}_gap_before_n")).alias(
            f"{c}_ref_elapsed_mean"
        )
        for c, _ in ITEM_ACTION_CODES
    ]
    return stats.filter(F.col("hist_item_n") > 0).select("item", *cols)


def item_dwell_after(stats: DataFrame) -> DataFrame:
    """Mean seconds from an item action to the session's next action."""
    return stats.filter(F.col("gap_after_n") > 0).select(
        "item",
        safe_div(F.col("gap_after_sum"), F.col("gap_after_n")).alias("next_elapsed_time"),
        safe_div(F.col("click_gap_after_sum"), F.col("click_gap_after_n")).alias(
            "next_elapsed_time_byco"
        ),
    )


def item_action_mix(stats: DataFrame) -> DataFrame:
    """Share of each item action type among the item's hist item actions."""
    return stats.filter(F.col("hist_item_n") > 0).select(
        "item",
        *[
            safe_div(F.col(f"{c}_n"), F.col("hist_item_n")).alias(f"{c}_at_rate")
            for c, _ in ITEM_ACTION_CODES
        ],
    )


def dropout_rates(stats: DataFrame, viewed_only: bool = False) -> DataFrame:
    """Sessions that looked at the item but did not click it, as a share.

    The denominator is sessions that looked or clicked, so sessions that
    clicked without looking stay in it; with ``viewed_only`` it is the sessions
    that looked, and items that nobody looked at are left out.
    """
    images, views = ("image_sessions", "view_sessions") if viewed_only else ("image_or_click", "view_or_click")
    return stats.filter(F.col(views) > 0).select(
        "item",
        safe_div(F.col("image_dropouts"), F.col(images)).alias("dropout_rate"),
        safe_div(F.col("view_dropouts"), F.col(views)).alias("all_dropout_rate"),
    )


def direct_click_count(stats: DataFrame) -> DataFrame:
    """Sessions that began with a (non-target) clickout on the item."""
    return stats.filter(F.col("nosearch_cnt") > 0).select(
        "item", F.col("nosearch_cnt").cast("bigint")
    )


def item_click_rate(stats: DataFrame) -> DataFrame:
    """Clicks on the item divided by the number of distinct clicked items.

    The divisor is one scalar, counted by one aggregate job.
    """
    clicked = stats.filter(F.col("clicks") > 0)
    n_items = clicked.count()
    return clicked.select(
        "item",
        F.col("clicks").cast("bigint"),
        (F.col("clicks") / F.lit(max(n_items, 1))).cast("double").alias("ctrbyitem"),
    )


def impression_score(log: DataFrame) -> DataFrame:
    """Mean of 1 / (1-based position) over every slate in the log."""
    shown = log.filter(
        (F.col("action_type") == CLICKOUT) & F.col("impression_list").isNotNull()
    ).select(F.posexplode("impression_list").alias("position", "item"))
    return shown.groupBy("item").agg(
        F.avg(1.0 / (F.col("position") + 1)).alias("impression_score")
    )


def coclick_counts(si: DataFrame) -> DataFrame:
    """Sessions in which two distinct items were both clicked (hist clicks).

    The pairs come from a self-join of each session's distinct clicked items;
    the join is on the session, so AQE's skew handling splits a session with
    unusually many clicks across tasks, and partial aggregation merges the
    pair counts before the shuffle by pair.
    """
    clicked = si.filter(F.col("hist_clicks") > 0).select("session_id", "reference")
    a = clicked.select("session_id", F.col("reference").alias("item"))
    b = clicked.select("session_id", F.col("reference").alias("neighbour"))
    pairs = a.join(b, "session_id").filter(F.col("item") != F.col("neighbour"))
    return pairs.groupBy("item", "neighbour").agg(F.count(F.lit(1)).alias("n"))


def transitions(annotated: DataFrame) -> DataFrame:
    """Clicked item and the item of the action right before it.

    Hist clickouts with a reference whose previous action in the session is an
    item action with a reference.
    """
    prev_item = F.col("prev_action").isin(*ITEM_ACTIONS) & F.col("prev_reference").isNotNull()
    return annotated.filter(
        (F.col("is_y") == 0)
        & (F.col("action_type") == CLICKOUT)
        & F.col("reference").isNotNull()
        & prev_item
    ).select("reference", F.col("prev_reference").alias("last_reference"))


def transition_likelihood(annotated: DataFrame) -> DataFrame:
    """P(previous item | clicked item) = n(ref, last) / n(ref)."""
    moves = transitions(annotated)
    pairs = moves.groupBy("reference", "last_reference").agg(F.count(F.lit(1)).alias("n"))
    per_ref = moves.groupBy("reference").agg(F.count(F.lit(1)).alias("n_ref"))
    return pairs.join(per_ref, "reference").withColumn(
        "likelihood", (F.col("n") / F.col("n_ref")).cast("double")
    )


def transition_posterior(likelihood: DataFrame) -> DataFrame:
    """prior = n(ref) / distinct references; posterior = likelihood * prior."""
    n_refs = likelihood.select("reference").distinct().count()
    prior = (F.col("n_ref") / F.lit(max(n_refs, 1))).cast("double")
    return likelihood.select(
        "reference",
        "last_reference",
        prior.alias("prior"),
        (F.col("likelihood") * prior).alias("posterior"),
    )


def click_sessions(si: DataFrame) -> DataFrame:
    """Exact number of distinct sessions with a clickout on each reference.

    ``si`` already holds one row per (session, reference), built without a
    shuffle from the session-partitioned log, so the distinct count is a plain
    count whose partial sums are merged map-side: one small row per item and
    task crosses the network.
    """
    return (
        si.filter(F.col("all_clicks") > 0)
        .groupBy("reference")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
