"""The wide feature table: one row per (target, displayed item) with every
feature and the click label.

Order of work, chosen to keep wide rows from being shuffled:

1. Target-level features come from one pass of session windows over the log and stay in a
   table of one row per target.
2. The slates are exploded with only those columns of the target that the joins need.
3. Pre-aggregated summaries are joined once each, those that add few columns first: the three
   context click tables, the transition table, the co-click scores and the (session, item)
   table. The item profile, which holds every per-item statistic, comes last.
4. The target-level features join by target, and all features that compare the items of a
   slate follow there. They need no order within the slate, so one shuffle and one sort
   serve them all. This is the only shuffle of rows that carry the item profile.

With ``checkpoint`` set on the log, the annotated log and the target table are stored first:
they feed several branches, and stored tables cut the plan and let lost tasks restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slaterank.functions.kernels import avg_rank, not_negative
from slaterank.operators import affinity as aff
from slaterank.operators import candidates as cand_ops
from slaterank.operators import catalogue as cat_ops
from slaterank.operators import items as item_ops
from slaterank.operators import sessions as sess_ops
from slaterank.operators.log import category_frequencies, country_name
from slaterank.plans.context import ClickLog
from slaterank.session import stored

KEY = ["session_id", "step", "position"]
ID_COLUMNS = ["session_id", "step", "position", "impression", "user_id", "is_train", "split", "timestamp"]

TARGET_FEATURES = (
    ["desktop", "mobile"]
    + [n for n, _ in sess_ops.FILTER_FLAGS]
    + ["session_duration", "step_duration", "elapsed_time", "step_elapsed_mean", "sub_step"]
    + sess_ops.PREVIOUS_ACTION_COLUMNS
    + [n for n, _ in sess_ops.ENTRY_ACTION_COLUMNS]
    + ["it_count", "is_zeroit", "uniqueref_ratio"]
    + [n for n, _ in sess_ops.SESSION_COUNT_COLUMNS]
    + ["couted_price_mean", "city_prob", "platform_prob", "country_name_prob"]
)

# What the joins after the explode read from a target besides its slate.
JOIN_INPUTS = ["city", "platform", "tsh24", "last_reference", "numeric_refs", "cnt"]

# What the slate features read from a target.
SLATE_INPUTS = [
    "is_train", "timestamp", "last_reference", "last_last_reference", "last_timestamp",
    "couted_price_mean", "co_pos_min", "co_pos_mean", "co_pos_max",
]

CANDIDATE_FEATURES = (
    ["pos_rate", "n_imps", "price", "price_norm", "price_norm_rank", "discount_rate"]
    + ["co_pos_min", "co_pos_mean", "co_pos_max"]
    + ["co_pos_min_diff", "co_pos_mean_diff", "clickouted_pos_max_diff"]
    + ["is_last", "elapsed_time_between_is_last", "etbil_x_pr", "is_last_last"]
    + ["clickouted", "clickouted_price_diff", "precnt_ratio"]
    + [n for n, _ in item_ops.INTERACTION_FLAGS]
    + [n for n, _ in aff.SHARE_COLUMNS]
    + [f"clickouted_u{k}" for k in range(1, 6)] + ["clickouted_up1", "clickouted_up2", "clickouted_sum"]
    + [f"is_last_u{k}" for k in range(1, 6)] + ["is_last_up1", "is_last_up2", "is_last_sum"]
    + ["rating", "star", "r_price_norm", "s_price_norm"]
    + ["impression_score"] + [f"prop_svd_{k}" for k in range(1, 11)]
    + ["ctrbyitem", "cocntall_norm", "ctrbyprops", "nosearch_cnt"]
    + ["dropout_rate", "all_dropout_rate"]
    + ["next_elapsed_time", "next_elapsed_time_byco"]
    + ["ref_elapsed_mean"] + [f"{c}_ref_elapsed_mean" for c, _ in item_ops.ITEM_ACTION_CODES]
    + [f"{c}_at_rate" for c, _ in item_ops.ITEM_ACTION_CODES]
    + [f"{c}_at_rate_rank" for c, _ in item_ops.ITEM_ACTION_CODES]
    + ["ctrbycity", "ctrbycity_rank", "ctrbyplatform", "ctrbyplatform_rank", "ctrbytsh24"]
    + ["bayes_li", "sv2v_score", "sv2v_score_mean", "sv2v_score_std", "sv2v_score_norm"]
)


def item_profile(c: ClickLog, properties: list[str], candidates: DataFrame) -> DataFrame:
    """Every per-item statistic in one item-keyed table.

    Built by joining item-sized tables with each other (cheap), so the
    candidates need a single join to receive all of them.
    """
    stats = c.item_stats
    n_clicked = stats.filter(F.col("clicks") > 0).count()
    core = stats.select(
        "item",
        F.col("clicks").alias("cocntall"),
        (F.col("clicks") / F.lit(max(n_clicked, 1))).alias("ctrbyitem"),
        "nosearch_cnt",
        F.when(F.col("view_or_click") > 0, F.try_divide(F.col("image_dropouts").cast("double"), F.col("image_or_click"))).alias("dropout_rate"),
        F.when(F.col("view_or_click") > 0, F.try_divide(F.col("view_dropouts").cast("double"), F.col("view_or_click"))).alias("all_dropout_rate"),
        F.try_divide(F.col("gap_after_sum"), F.col("gap_after_n")).alias("next_elapsed_time"),
        F.try_divide(F.col("click_gap_after_sum"), F.col("click_gap_after_n")).alias("next_elapsed_time_byco"),
        F.try_divide(F.col("gap_before_sum"), F.col("gap_before_n")).alias("ref_elapsed_mean"),
        *[
            F.try_divide(F.col(f"{k}_gap_before_sum"), F.col(f"{k}_gap_before_n")).alias(f"{k}_ref_elapsed_mean")
            for k, _ in item_ops.ITEM_ACTION_CODES
        ],
        *[
            F.try_divide(F.col(f"{k}_n").cast("double"), F.col("hist_item_n")).alias(f"{k}_at_rate")
            for k, _ in item_ops.ITEM_ACTION_CODES
        ],
    )
    classes = c.item_classes
    shares = aff.class_click_share(stats, classes.select("item", "star", "rating"))
    scores = item_ops.impression_score(c.log)
    svd = cat_ops.item_property_svd(c.spark, c.catalogue).withColumn(
        "item", cat_ops.item_key("item_id")
    ).drop("item_id")
    props = cat_ops.property_columns(c.catalogue, properties).withColumn(
        "item", cat_ops.item_key("item_id")
    ).drop("item_id")
    price_means = cand_ops.item_price_means(candidates)
    profile = (
        price_means.join(scores, "item", "full")
        .join(core, "item", "full")
        .join(shares, "item", "full")
        .join(classes, "item", "full")
        .join(svd, "item", "full")
        .join(props, "item", "full")
    )
    return profile.withColumnRenamed("item", "impression")


def build_feature_matrix(c: ClickLog, min_coverage: float = 0.2) -> DataFrame:
    """The feature table; see the module docstring for the order of work."""
    properties = cat_ops.selected_properties(c.catalogue, min_coverage)
    prop_cols = [cat_ops.property_column(p) for p in properties]

    # 1. Target rows with their session features and category frequencies.
    freq = category_frequencies(c.log)
    targets = c.targets.withColumn("country_name", country_name("city"))
    for attr in ("city", "platform", "country_name"):
        f = freq.filter(F.col("attribute") == attr).select(
            F.col("value").alias(attr), F.col("share").alias(f"{attr}_prob")
        )
        targets = targets.join(f, attr, "left")
    t0 = c.t0
    targets = targets.withColumn("tsh24", sess_ops.time_bucket(t0))
    shown = ["reference", "is_train", "impression_list", "price_list"]
    own = dict.fromkeys([*SLATE_INPUTS, "user_id", "split", *TARGET_FEATURES])
    columns = dict.fromkeys([*cand_ops.SLATE, *shown, *JOIN_INPUTS, *own])
    targets = targets.select(*columns)
    if c.checkpoint:
        targets = stored(targets, "targets")

    # 2. Explode with the few columns that the joins need.
    slates = cand_ops.explode_slates(targets.select(*cand_ops.SLATE, *shown, *JOIN_INPUTS))
    cands = slates.drop(*shown)

    # 3. Joins with pre-aggregated summaries, those that add few columns first.
    clicks = c.hist_clicks.withColumn("tsh24", sess_ops.time_bucket(t0))
    cands = aff.context_share(cands, clicks, "city", "ctrbycity").drop("city")
    cands = aff.context_share(cands, clicks, "platform", "ctrbyplatform").drop("platform")
    cands = aff.context_share(cands, clicks, "tsh24", "ctrbytsh24").drop("tsh24", "ctrbytsh24_n")
    cands = aff.transition_score(cands, c.transition_likelihood).drop("last_reference")
    cands = aff.coclick_links(cands, c.session_items, c.coclick_edges)
    touched = ["clickouted", "precnt_ratio", *[n for n, _ in item_ops.INTERACTION_FLAGS + aff.SHARE_COLUMNS]]
    cands = aff.attach_session_items(cands, c.session_items).select(
        *[name for name in cands.columns if name not in ("numeric_refs", "cnt")], *touched
    )
    profile = item_profile(c, properties, slates)
    cands = cands.join(profile, "impression", "left")
    fills = {
        "impression_score": 0.0, "ctrbyitem": 0.0, "ctrbyprops": 0.0,
        "cocntall": 0, "nosearch_cnt": 0, "rating": -1.0, "star": -1,
        **{f"prop_svd_{k}": 0.0 for k in range(1, 11)},
        **{f"{k}_at_rate": 0.0 for k, _ in item_ops.ITEM_ACTION_CODES},
        **{p: 0 for p in prop_cols},
    }
    cands = cands.withColumns({k: F.coalesce(F.col(k), F.lit(v)) for k, v in fills.items()})
    cands = cands.withColumn("discount_rate", F.try_divide(F.col("price").cast("double"), F.col("item_price_mean")))

    # 4. Target-level features and everything that compares the items of a slate.
    cands = cands.join(targets.select(*cand_ops.SLATE, *own), cand_ops.SLATE)
    pos = F.col("pos")
    mean = F.col("couted_price_mean")
    cands = cands.withColumns(
        {
            "co_pos_min_diff": pos - F.col("co_pos_min"),
            "co_pos_mean_diff": pos - F.col("co_pos_mean"),
            "clickouted_pos_max_diff": F.col("co_pos_max") - pos,
            "is_last": (F.col("impression") == F.col("last_reference")).cast("int"),
            "is_last_last": (F.col("impression") == F.col("last_last_reference")).cast("int"),
            "clickouted_price_diff": not_negative(F.when(mean != 0, F.col("price") / mean)),
        }
    )
    any_last = F.max("is_last").over(cand_ops.slate_window()) == 1
    cands = cands.withColumn(
        "elapsed_time_between_is_last",
        F.when(any_last, F.col("timestamp") - F.col("last_timestamp")),
    ).withColumn("etbil_x_pr", F.col("elapsed_time_between_is_last") * F.col("pos_rate"))
    cands = cand_ops.slate_price_features(cands)
    cands = cand_ops.neighbour_flags(cands, "is_last")
    cands = cand_ops.neighbour_flags(cands, "clickouted")
    cands = cand_ops.price_zscore_by_class(cands)
    cands = aff.normalise_links(cands)
    cands = cands.withColumns(cand_ops.slate_zscore("cocntall", "cocntall"))
    cands = aff.rank_columns(cands, [f"{k}_at_rate" for k, _ in item_ops.ITEM_ACTION_CODES])
    ranks = {f"{n}_rank": avg_rank(f"{n}_n", cand_ops.SLATE) for n in ("ctrbycity", "ctrbyplatform")}
    cands = cands.withColumns(ranks)

    features = TARGET_FEATURES + CANDIDATE_FEATURES + prop_cols
    return cands.select(
        *ID_COLUMNS,
        *[F.col(f).cast("double").alias(f) for f in features],
        F.col("clicked").cast("int"),
    )


def feature_names(df: DataFrame) -> list[str]:
    """Model inputs of a feature table: every column but ids and the label."""
    return [c for c in df.columns if c not in ID_COLUMNS and c != "clicked"]
