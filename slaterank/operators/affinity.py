"""Features that relate a displayed item to its session, its context or the
item the user touched last.

Each function joins one pre-aggregated table to the candidates. The tables
are reduced before the join (per session and item, per context and item, per
item pair), so the candidate rows are joined with summaries, never with raw
log rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slaterank.functions.kernels import CLICKOUT, avg_rank, safe_div
from slaterank.operators.candidates import SLATE, slate_window
from slaterank.operators.items import INTERACTION_FLAGS, ITEM_ACTION_CODES

# Share columns for the session's item actions on the candidate, named for the
# action each one counts.
SHARE_COLUMNS = [(f"{code}_ratio", f"{code}_n") for code, _ in ITEM_ACTION_CODES]


def attach_session_items(cands: DataFrame, si: DataFrame) -> DataFrame:
    """Join the (session, item) summary to each candidate.

    Adds ``clickouted``, the five interaction flags, ``precnt_ratio`` (needs
    ``numeric_refs`` from the target row) and the six action shares, which
    are NULL when the session's hist item actions never touch the item.
    """
    cols = ["hist_clicks", "hist_item_n", "numeric_n", "first_click_step"]
    cols += [f"{c}_n" for c, _ in ITEM_ACTION_CODES] + [n for n, _ in INTERACTION_FLAGS]
    right = si.select(
        "session_id", F.col("reference").alias("impression"), *[F.col(c).alias(f"si_{c}") for c in cols]
    )
    j = cands.join(right, ["session_id", "impression"], "left")
    touched = F.coalesce(F.col("si_hist_item_n"), F.lit(0)) > 0
    new = {
        "clickouted": (F.coalesce(F.col("si_hist_clicks"), F.lit(0)) > 0).cast("int"),
        **{n: F.coalesce(F.col(f"si_{n}"), F.lit(0)).cast("int") for n, _ in INTERACTION_FLAGS},
        "precnt_ratio": F.coalesce(
            safe_div(F.coalesce(F.col("si_numeric_n"), F.lit(0)), F.col("numeric_refs")),
            F.lit(0.0),
        ),
        **{
            name: F.when(touched, safe_div(F.col(f"si_{n}"), F.col("cnt")))
            for name, n in SHARE_COLUMNS
        },
    }
    return j.withColumns(new)


def coclick_links(cands: DataFrame, si: DataFrame, edges: DataFrame) -> DataFrame:
    """``sv2v_score``: co-click count between the candidate and the session's
    earliest clicked item that has an edge to it.

    The candidate is paired only with its own session's distinct clicked items
    (a join on the session), and those pairs are looked up in the edge table;
    the edge table is never expanded per session.
    """
    clicked = si.filter(F.col("hist_clicks") > 0).select(
        "session_id", F.col("reference").alias("clicked_item"), "first_click_step"
    )
    keys = cands.select("session_id", "step", "position", "impression")
    pairs = keys.join(clicked, "session_id").filter(
        F.col("clicked_item") != F.col("impression")
    )
    e = edges.select(
        F.col("item").alias("clicked_item"), F.col("neighbour").alias("impression"), "n"
    )
    scored = (
        pairs.join(e, ["clicked_item", "impression"])
        .groupBy("session_id", "step", "position")
        .agg(F.min_by("n", "first_click_step").alias("sv2v_score"))
    )
    return cands.join(scored, ["session_id", "step", "position"], "left")


def coclick_score(
    cands: DataFrame, si: DataFrame, edges: DataFrame, true_zscore: bool = False
) -> DataFrame:
    """``coclick_links`` with its slate normalisation."""
    return normalise_links(coclick_links(cands, si, edges), true_zscore)


def normalise_links(cands: DataFrame, true_zscore: bool = False) -> DataFrame:
    """Mean, deviation and norm of ``sv2v_score`` in each slate.

    ``sv2v_score_norm`` is score - mean / std (the mean divided by the
    deviation, subtracted from the score) by default; set ``true_zscore`` for
    (score - mean) / std.
    """
    mean = F.avg("sv2v_score").over(slate_window())
    std = F.stddev_samp("sv2v_score").over(slate_window())
    constant = F.min("sv2v_score").over(slate_window()) == F.max("sv2v_score").over(slate_window())
    out = cands.withColumns(
        {
            "sv2v_score": F.col("sv2v_score").cast("bigint"),
            "sv2v_score_mean": mean.cast("double"),
            "sv2v_score_std": std.cast("double"),
            "_sv2v_const": constant,
        }
    )
    s, m, sd = F.col("sv2v_score"), F.col("sv2v_score_mean"), F.col("sv2v_score_std")
    norm = safe_div(s - m, sd) if true_zscore else s - safe_div(m, sd)
    valid = sd.isNotNull() & ~F.col("_sv2v_const") & s.isNotNull()
    return out.withColumn("sv2v_score_norm", F.when(valid, norm)).drop("_sv2v_const")


def transition_score(cands: DataFrame, likelihood: DataFrame) -> DataFrame:
    """``bayes_li``: likelihood of (impression, target's last_reference); 0 if none.

    Matched as a two-column key, never by concatenating the ids.
    """
    right = likelihood.select(
        F.col("reference").alias("impression"),
        F.col("last_reference"),
        F.col("likelihood").alias("bayes_li"),
    )
    j = cands.join(right, ["impression", "last_reference"], "left")
    return j.withColumn("bayes_li", F.coalesce(F.col("bayes_li"), F.lit(0.0)))


def context_clicks(clicks: DataFrame, context: str) -> DataFrame:
    """Clicks per (context, item) and per context, from hist clicks.

    Both counts are grouped aggregates with map-side partial aggregation, so a
    hot city never lands in one task; the per-context totals are a table the
    size of the context list.
    """
    per_item = clicks.groupBy(context, F.col("reference").alias("impression")).agg(
        F.count(F.lit(1)).alias("ctx_item_clicks")
    )
    totals = clicks.groupBy(context).agg(F.count(F.lit(1)).alias("ctx_clicks"))
    return per_item.join(totals, context)


def context_share(cands: DataFrame, clicks: DataFrame, context: str, name: str) -> DataFrame:
    """Candidate's share of the clicks in the target's ``context`` value.

    Adds ``name`` (0 if the item has no click there) and ``name_n``, its clicks there.
    """
    per_item = context_clicks(clicks, context)
    j = cands.join(per_item, [context, "impression"], "left")
    share = F.coalesce(safe_div(F.col("ctx_item_clicks"), F.col("ctx_clicks")), F.lit(0.0))
    j = j.withColumns({name: share, f"{name}_n": F.coalesce(F.col("ctx_item_clicks"), F.lit(0))})
    return j.drop("ctx_item_clicks", "ctx_clicks")


def click_share(cands: DataFrame, clicks: DataFrame, context: str, name: str) -> DataFrame:
    """``context_share`` with ``name_rank``, its average rank in the slate, descending.

    The rank is taken on the click count, which orders a slate's items the same way as the
    share because all of a slate's candidates share the context, without floating-point ties.
    """
    shares = context_share(cands, clicks, context, name)
    return shares.withColumn(f"{name}_rank", avg_rank(f"{name}_n", SLATE)).drop(f"{name}_n")


def class_click_share(stats: DataFrame, classes: DataFrame) -> DataFrame:
    """Per clicked item: its clicks / clicks of all items of its (star, rating) class.

    ``classes`` maps the item (as text) to ``star`` and ``rating``; items not in
    it form the class (-1, -1).
    """
    clicked = stats.filter(F.col("clicks") > 0).select("item", "clicks")
    j = clicked.join(classes, "item", "left").withColumns(
        {
            "star": F.coalesce(F.col("star"), F.lit(-1)),
            "rating": F.coalesce(F.col("rating"), F.lit(-1.0)),
        }
    )
    total = j.groupBy("star", "rating").agg(F.sum("clicks").alias("class_clicks"))
    return j.join(total, ["star", "rating"]).select(
        "item", (F.col("clicks") / F.col("class_clicks")).cast("double").alias("ctrbyprops")
    )


def rank_columns(cands: DataFrame, columns: list[str]) -> DataFrame:
    """``<c>_rank``: average descending rank of each column in the slate."""
    return cands.withColumns({f"{c}_rank": avg_rank(c, SLATE) for c in columns})
