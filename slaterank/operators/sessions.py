"""Per-action and per-target session features, computed with session windows.

``annotate_actions`` adds, to every action, what its session says about it:
gaps to the neighbouring actions, the last item touched before it, the action
two steps back, sub-session starts and session-wide counts. All windows are
keyed by ``session_id`` (or a superset), so on the prepared log, which is
already partitioned by session, they run without another shuffle.

``target_features`` keeps the target rows of that annotated log and turns the
session context into the target-level feature columns. Computing them before
the slate is exploded means each value is computed once per target rather
than once per displayed item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slaterank.functions.kernels import (
    ACTION_CODES,
    CLICKOUT,
    SECONDS_PER_DAY,
    is_item_action,
    safe_div,
)

def _session() -> Window:
    return Window.partitionBy("session_id")


def _session_order() -> Window:
    return Window.partitionBy("session_id").orderBy("step")


def _before() -> Window:
    """All earlier actions of the session."""
    return _session_order().rowsBetween(Window.unboundedPreceding, -1)

# Filter phrases searched in current_filters, with their feature names.
FILTER_FLAGS = [
    ("cf_sbp", "Sort by Price"),
    ("cf_sbd", "Sort By Distance"),
    ("cf_sbr", "Sort By Rating"),
    ("cf_fod", "Focus on Distance"),
    ("cf_fsr", "Focus on Rating"),
    ("cf_bev", "Best Value"),
]

# Columns flagging the type of the action just before the target.
PREVIOUS_ACTION_COLUMNS = [f"lat_{code}" for code in ACTION_CODES.values()]

# Columns flagging the first action of the session's latest city sub-session.
ENTRY_ACTION_COLUMNS = [
    ("at_fa_sfd", "search for destination"),
    ("at_fa_iii", "interaction item image"),
    ("at_fa_coi", "clickout item"),
    ("at_fa_sfi", "search for item"),
    ("at_fa_sfp", "search for poi"),
    ("at_fa_coso", "change of sort order"),
    ("at_fa_fis", "filter selection"),
    ("at_fa_iiinfo", "interaction item info"),
    ("at_fa_iirat", "interaction item rating"),
    ("at_fa_iidea", "interaction item deals"),
]

# Per-session counts of each item action type, by feature name.
SESSION_COUNT_COLUMNS = [
    ("iir_cnt", "interaction item rating"),
    ("iif_cnt", "interaction item info"),
    ("iii_cnt", "interaction item image"),
    ("iid_cnt", "interaction item deals"),
    ("sfi_cnt", "search for item"),
    ("co_cnt", "clickout item"),
]


def _hist() -> Column:
    return F.col("is_y") == 0


def _click_position() -> Column:
    """1-based position of a clickout's reference in its own slate, else 1."""
    p = F.array_position(F.col("impression_list"), F.col("reference"))
    return F.coalesce(F.nullif(p, F.lit(0)), F.lit(1))


def _clicked_price() -> Column:
    """Price at the first position of a clickout's reference; 0 if absent."""
    p = F.array_position(F.col("impression_list"), F.col("reference"))
    return F.coalesce(F.get(F.col("price_list"), p - 1), F.lit(0))


def annotate_actions(log: DataFrame) -> DataFrame:
    """Every log action with its session context (see module docstring)."""
    hist = _hist()
    hist_item = hist & is_item_action()
    hist_click = hist & (F.col("action_type") == CLICKOUT)
    city_order = Window.partitionBy("session_id", "city").orderBy("step")

    step1 = log.select(
        "*",
        (F.col("timestamp") - F.lag("timestamp").over(_session_order())).alias("gap_prev"),
        (F.lead("timestamp").over(_session_order()) - F.col("timestamp")).alias("gap_next"),
        F.lag("action_type").over(_session_order()).alias("prev_action"),
        F.lag("reference").over(_session_order()).alias("prev_reference"),
        F.lag("reference", 2).over(_session_order()).alias("ref_2back"),
        F.last(
            F.when(hist_item, F.struct(F.col("reference"), F.col("timestamp"))),
            ignorenulls=True,
        )
        .over(_before())
        .alias("last_item"),
        F.first("timestamp").over(_session_order()).alias("session_start"),
        F.first("timestamp").over(city_order).alias("city_start"),
        F.row_number().over(city_order).cast("int").alias("sub_step"),
        F.min(F.when(hist, F.col("step"))).over(Window.partitionBy("session_id", "city"))
        .alias("city_hist_start"),
        # First hist item action per (session, reference): distinct references.
        (
            F.row_number().over(
                Window.partitionBy("session_id", "reference", hist_item).orderBy("step")
            )
            == 1
        ).alias("first_of_ref"),
        F.row_number().over(_session_order()).alias("session_rank"),
        F.when(hist_click, _click_position()).alias("click_pos"),
        F.when(hist_click, _clicked_price()).alias("click_price"),
    )
    step2 = step1.select(
        "*",
        F.count(F.lit(1)).over(_session()).alias("it_count"),
        F.avg(F.when(F.col("gap_prev") > 0, F.col("gap_prev"))).over(_session())
        .alias("step_elapsed_mean"),
        F.sum(F.when(hist_item, 1).otherwise(0)).over(_session()).alias("cnt"),
        F.sum(
            F.when(hist_item & F.col("reference").isNotNull() & F.col("first_of_ref"), 1)
            .otherwise(0)
        )
        .over(_session())
        .alias("distinct_refs"),
        *[
            F.sum(F.when(hist & (F.col("action_type") == a), 1).otherwise(0))
            .over(_session())
            .alias(name)
            for name, a in SESSION_COUNT_COLUMNS
        ],
        F.min("click_pos").over(_session()).alias("co_pos_min_raw"),
        F.max("click_pos").over(_session()).alias("co_pos_max_raw"),
        F.avg("click_pos").over(_session()).alias("co_pos_mean_raw"),
        F.avg("click_price").over(_session()).alias("couted_price_mean_raw"),
        F.max("city_hist_start").over(_session()).alias("latest_sub_start"),
        F.sum(
            F.when(
                (F.col("action_type") != CLICKOUT)
                & F.col("reference").rlike("^[0-9]+$"),
                1,
            ).otherwise(0)
        )
        .over(_session())
        .alias("numeric_refs"),
    )
    return step2.withColumn(
        "entry_action",
        F.max(F.when(F.col("step") == F.col("latest_sub_start"), F.col("action_type")))
        .over(_session()),
    )


def target_features(annotated: DataFrame) -> DataFrame:
    """One row per target with every target-level feature column."""
    t = annotated.filter(F.col("is_y") == 1)
    filters = F.coalesce(F.col("current_filters"), F.lit(""))
    session_seconds = F.col("timestamp") - F.col("session_start")
    step_seconds = F.col("timestamp") - F.col("city_start")
    cols = {
        "desktop": (F.col("device") == "desktop").cast("int"),
        "mobile": (F.col("device") == "mobile").cast("int"),
        **{name: filters.contains(text).cast("int") for name, text in FILTER_FLAGS},
        "session_seconds": session_seconds,
        "step_seconds": step_seconds,
        "session_duration": F.pmod(session_seconds, F.lit(SECONDS_PER_DAY)),
        "step_duration": F.pmod(step_seconds, F.lit(SECONDS_PER_DAY)),
        "elapsed_time": F.col("gap_prev"),
        **{
            f"lat_{code}": F.coalesce((F.col("prev_action") == a).cast("int"), F.lit(0))
            for a, code in ACTION_CODES.items()
        },
        **{
            name: F.coalesce((F.col("entry_action") == a).cast("int"), F.lit(0))
            for name, a in ENTRY_ACTION_COLUMNS
        },
        "is_zeroit": (F.col("it_count") == 1).cast("int"),
        "uniqueref_ratio": safe_div(F.col("distinct_refs"), F.col("cnt")),
        "co_pos_min": F.coalesce(F.col("co_pos_min_raw"), F.lit(1)).cast("bigint"),
        "co_pos_max": F.coalesce(F.col("co_pos_max_raw"), F.lit(1)).cast("bigint"),
        "co_pos_mean": F.coalesce(F.col("co_pos_mean_raw"), F.lit(1.0)).cast("double"),
        "couted_price_mean": F.coalesce(
            F.col("couted_price_mean_raw"), F.lit(-1.0)
        ).cast("double"),
        "last_reference": F.coalesce(F.col("last_item.reference"), F.lit("-1")),
        "last_timestamp": F.coalesce(F.col("last_item.timestamp"), F.lit(-1)).cast(
            "bigint"
        ),
        "last_last_reference": F.coalesce(F.col("ref_2back"), F.lit("-1")),
    }
    for name, _ in SESSION_COUNT_COLUMNS:
        cols[name] = F.col(name).cast("bigint")
    return t.withColumns(cols)


def time_bucket(t0: int, hours: int = 24) -> Column:
    """1-based bucket of ``hours`` counted from ``t0`` (epoch seconds)."""
    return (F.floor((F.col("timestamp") - F.lit(t0)) / F.lit(hours * 3600)) + 1).cast(
        "bigint"
    )


def first_clickout_time(log: DataFrame) -> int:
    """Least timestamp of any clickout in the log, targets included.

    A single scalar reaches the driver; it anchors the day buckets.
    """
    row = log.filter(F.col("action_type") == CLICKOUT).agg(F.min("timestamp")).first()
    return int(row[0]) if row and row[0] is not None else 0


def session_hist_clicks(log: DataFrame) -> DataFrame:
    """Hist clickouts with a reference: the log's observed clicks."""
    return log.filter(
        _hist() & (F.col("action_type") == CLICKOUT) & F.col("reference").isNotNull()
    )


def city_switches(log: DataFrame) -> DataFrame:
    """Per target: city changes in its session up to it, and whether it is in
    the session's first city.

    ``city_switches`` counts consecutive action pairs (by step) whose cities
    differ, up to and including the target; ``in_first_city`` is 1 when the
    target's city is the city of the session's lowest step. A user comparing
    destinations behaves differently from one who stayed on one city.
    """
    changed = (F.col("city") != F.lag("city").over(_session_order())).cast("int")
    steps = log.select(
        "session_id", "step", "city", "is_y",
        F.coalesce(changed, F.lit(0)).alias("_changed"),
        F.first("city").over(_session_order()).alias("_first_city"),
    )
    running = F.sum("_changed").over(
        _session_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = steps.withColumn("city_switches", running.cast("bigint"))
    return out.filter(F.col("is_y") == 1).select(
        "session_id",
        "step",
        "city_switches",
        (F.col("city") == F.col("_first_city")).cast("int").alias("in_first_city"),
    )
