"""Jobs: each function takes a Spark session and a data folder holding
``train_log``, ``test_log``, ``item_metadata`` and ``submission_template``,
and returns one result table as a DataFrame.

The jobs are thin compositions of the operators; the operators hold the
logic. Jobs that must leave a table behind (the prepared log, the parsed
catalogue, the answer file) write it under the session's checkpoint folder
(``spark.checkpoint.dir``), replacing any earlier output, and return the table
read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slaterank.functions.kernels import CLICKOUT, not_negative
from slaterank.operators import affinity as aff
from slaterank.operators import audit, click_model, returning, similarity, trends
from slaterank.operators import candidates as cand_ops
from slaterank.operators import catalogue as cat_ops
from slaterank.operators import export as export_ops
from slaterank.operators import items as item_ops
from slaterank.operators import log as log_ops
from slaterank.operators import metrics as metric_ops
from slaterank.operators import sessions as sess_ops
from slaterank.plans.context import ClickLog
from slaterank.session import shared_root, stored
from slaterank.sources.tables import read_csv, write_csv, write_table

CAND_KEY = ["session_id", "step", "position"]
TARGET_KEY = ["session_id", "step"]


def output_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Default place of a table that a job leaves behind: one per data folder, the same
    in every session, under the shared folder."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/slaterank/{name}-{source}"


# Log preparation ----------------------------------------------------------


def prepare_event_log(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Deduplicated, split-tagged, target-marked log, written partitioned by split.

    A rerun replaces the table at ``path``.
    """
    c = ClickLog(spark, data_dir)
    cols = [
        "user_id", "session_id", "step", "timestamp", "event_time", "action_type",
        "reference", "platform", "city", "device", "current_filters",
        "impression_list", "price_list", "is_train", "is_y", "valid_slate",
    ]
    path = path or output_path(spark, "prepared_log", data_dir)
    write_table(c.log.select(*cols), path, partition_by=["is_train"])
    return spark.read.parquet(path).select(*cols)


def load_item_catalogue(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Catalogue with parsed property lists, written as a table to ``path``."""
    c = ClickLog(spark, data_dir)
    path = path or output_path(spark, "item_catalogue", data_dir)
    write_table(c.catalogue, path)
    return spark.read.parquet(path).select("item_id", "property_list", "n_props")


def sample_event_log(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Whole sessions kept by a seeded hash of the session key."""
    c = ClickLog(spark, data_dir)
    kept = log_ops.sample_sessions(log_ops.stack_splits(c.train_raw, c.test_raw), fraction, seed)
    return kept.select(
        "is_train", "session_id", "step", "user_id", "timestamp", "action_type",
        "reference", "platform", "city", "device", "current_filters", "impressions", "prices",
    )


def select_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return log_ops.targets(c.log).select(
        "session_id", "step", "user_id", "timestamp", "reference", "platform", "city",
        "device", "current_filters", "impressions", "prices", "is_train",
    )


def encode_city(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return log_ops.encode_city(log_ops.stack_splits(c.train_raw, c.test_raw))


def city_subsessions(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return log_ops.city_subsessions(c.log)


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return log_ops.category_frequencies(c.log)


# Target-level features --------------------------------------------------


def target_context_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    names = ["desktop", "mobile"] + [n for n, _ in sess_ops.FILTER_FLAGS]
    return c.targets.select(*TARGET_KEY, *names)


def target_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return c.targets.select(
        *TARGET_KEY,
        F.col("session_seconds").cast("bigint"),
        F.col("step_seconds").cast("bigint"),
        F.col("session_duration").cast("bigint"),
        F.col("step_duration").cast("bigint"),
    )


def session_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return c.targets.select(
        *TARGET_KEY,
        F.col("elapsed_time").cast("bigint"),
        F.col("step_elapsed_mean").cast("double"),
    )


def previous_action_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return c.targets.select(*TARGET_KEY, *sess_ops.PREVIOUS_ACTION_COLUMNS)


def entry_action_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return c.targets.select(*TARGET_KEY, *[n for n, _ in sess_ops.ENTRY_ACTION_COLUMNS])


def session_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return c.targets.select(
        *TARGET_KEY,
        F.col("it_count").cast("bigint"),
        "is_zeroit",
        "uniqueref_ratio",
        *[n for n, _ in sess_ops.SESSION_COUNT_COLUMNS],
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return c.targets.select(*TARGET_KEY, "split")


def query_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates per target, counted from the slate itself (no row order)."""
    c = ClickLog(spark, data_dir)
    size = F.when(F.col("impression_list").isNull(), 0).otherwise(F.size("impression_list"))
    return c.targets.select(*TARGET_KEY, "split", size.cast("bigint").alias("n_candidates"))


# Catalogue --------------------------------------------------------------


def item_property_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return cat_ops.property_matrix(c.catalogue)


def property_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return cat_ops.property_coverage(c.catalogue)


def item_property_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return cat_ops.item_property_svd(spark, c.catalogue)


def item_rating_star(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return cat_ops.rating_and_star(c.catalogue)


def candidate_property_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long table: each candidate x selected property, with its count (0 if none)."""
    c = ClickLog(spark, data_dir)
    props = cat_ops.selected_properties(c.catalogue)
    counts = cat_ops.property_counts(c.catalogue, props)
    cands = c.candidates.select(*CAND_KEY, "impression").join(counts, "impression", "left")
    # Expanded after the join, so that candidates are shuffled and not their properties.
    long = cands.select(*CAND_KEY, "counts", F.explode(F.lit(props)).alias("property"))
    value = F.coalesce(F.try_element_at("counts", F.col("property")), F.lit(0))
    return long.select(*CAND_KEY, "property", value.cast("int").alias("value"))


# Candidates -------------------------------------------------------------


def candidate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return c.candidates.select(
        *CAND_KEY, "impression", "price", "n_imps", "pos", "pos_rate", "clicked", "is_train"
    )


def slate_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return cand_ops.slate_price_features(c.candidates).select(
        *CAND_KEY, "price_mean", "price_std", "price_norm", "price_norm_rank"
    )


def discount_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    means = cand_ops.item_price_means(c.candidates)
    return cand_ops.discount_rate(c.candidates, means).select(
        *CAND_KEY, "item_price_mean", "discount_rate"
    )


def _with_classes(c: ClickLog) -> DataFrame:
    classes = c.item_classes.select(F.col("item").alias("impression"), "rating", "star")
    j = c.candidates.join(classes, "impression", "left")
    return j.withColumns(
        {
            "rating": F.coalesce(F.col("rating"), F.lit(-1.0)),
            "star": F.coalesce(F.col("star"), F.lit(-1)).cast("int"),
        }
    )


def price_zscore_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    out = cand_ops.price_zscore_by_class(_with_classes(c))
    return out.select(
        *CAND_KEY, "rating", "star", "r_price_mean", "r_price_std", "r_price_norm",
        "s_price_mean", "s_price_std", "s_price_norm",
    )


def _last_touched(cands: DataFrame) -> DataFrame:
    is_last = (F.col("impression") == F.col("last_reference")).cast("int")
    gap = F.col("timestamp") - F.col("last_timestamp")
    out = cands.withColumn("is_last", is_last)
    any_last = F.max("is_last").over(cand_ops.slate_window()) == 1
    return out.withColumn(
        "elapsed_time_between_is_last", F.when(any_last, gap).cast("bigint")
    ).withColumn(
        "etbil_x_pr", F.col("elapsed_time_between_is_last") * F.col("pos_rate")
    )


def last_touched_item(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return _last_touched(c.candidates).select(
        *CAND_KEY, "last_reference", "last_timestamp", "is_last",
        "elapsed_time_between_is_last", "etbil_x_pr",
    )


def second_last_match(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return c.candidates.select(
        *CAND_KEY,
        "last_last_reference",
        (F.col("impression") == F.col("last_last_reference")).cast("int").alias("is_last_last"),
    )


def click_position_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    pos = F.col("pos")
    return c.candidates.select(
        *CAND_KEY, "co_pos_min", "co_pos_max", "co_pos_mean",
        (pos - F.col("co_pos_min")).cast("bigint").alias("co_pos_min_diff"),
        (pos - F.col("co_pos_mean")).cast("double").alias("co_pos_mean_diff"),
        (F.col("co_pos_max") - pos).cast("bigint").alias("clickouted_pos_max_diff"),
    )


def _session_joined(c: ClickLog, cands: DataFrame | None = None) -> DataFrame:
    return aff.attach_session_items(c.candidates if cands is None else cands, c.session_items)


def clicked_in_session(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return _session_joined(c).select(*CAND_KEY, "clickouted")


def clicked_price_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    mean = F.col("couted_price_mean")
    ratio = not_negative(F.when(mean != 0, F.col("price") / mean))
    return c.candidates.select(
        *CAND_KEY, "couted_price_mean", ratio.cast("double").alias("clickouted_price_diff")
    )


def neighbour_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    df = _last_touched(_session_joined(c))
    df = cand_ops.neighbour_flags(df, "clickouted")
    df = cand_ops.neighbour_flags(df, "is_last")
    cols = [f"clickouted_u{k}" for k in range(1, 6)] + ["clickouted_up1", "clickouted_up2"]
    cols += [f"is_last_u{k}" for k in range(1, 6)] + ["is_last_up1", "is_last_up2"]
    return df.select(*CAND_KEY, *cols, "clickouted_sum", "is_last_sum")


def viewed_item_share(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return _session_joined(c).select(*CAND_KEY, "precnt_ratio")


def session_item_action_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    df = _session_joined(c)
    touched = F.col("co_ratio").isNotNull()
    return df.select(
        *CAND_KEY,
        F.when(touched, F.col("cnt")).cast("bigint").alias("cnt"),
        "co_ratio", "iid_ratio", "iii_ratio", "iif_ratio", "iir_ratio", "sfi_ratio",
    )


def item_interaction_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return _session_joined(c).select(*CAND_KEY, *[n for n, _ in item_ops.INTERACTION_FLAGS])


def coclick_score(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    out = aff.coclick_score(c.candidates, c.session_items, c.coclick_edges)
    return out.select(*CAND_KEY, "sv2v_score", "sv2v_score_mean", "sv2v_score_std", "sv2v_score_norm")


def transition_score(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return aff.transition_score(c.candidates, c.transition_likelihood).select(*CAND_KEY, "bayes_li")


def item_click_count_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    clicks = c.item_stats.select(F.col("item").alias("impression"), F.col("clicks"))
    j = c.candidates.join(clicks, "impression", "left").withColumn(
        "cocntall", F.coalesce(F.col("clicks"), F.lit(0)).cast("bigint")
    )
    j = j.withColumns(cand_ops.slate_zscore("cocntall", "cocntall"))
    return j.select(*CAND_KEY, "cocntall", "cocntall_mean", "cocntall_std", "cocntall_norm")


def click_share_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    out = aff.click_share(c.candidates, c.hist_clicks, "city", "ctrbycity")
    return out.select(*CAND_KEY, "ctrbycity", "ctrbycity_rank")


def click_share_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    out = aff.click_share(c.candidates, c.hist_clicks, "platform", "ctrbyplatform")
    return out.select(*CAND_KEY, "ctrbyplatform", "ctrbyplatform_rank")


def click_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    t0 = c.t0
    clicks = c.hist_clicks.withColumn("tsh24", sess_ops.time_bucket(t0))
    cands = c.candidates.withColumn("tsh24", sess_ops.time_bucket(t0))
    out = aff.click_share(cands, clicks, "tsh24", "ctrbytsh24")
    return out.select(*CAND_KEY, "tsh24", "ctrbytsh24")


def click_share_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    shares = aff.class_click_share(
        c.item_stats, c.item_classes.select("item", "star", "rating")
    ).withColumnRenamed("item", "impression")
    j = _with_classes(c).join(shares, "impression", "left")
    return j.select(
        *CAND_KEY, "star", "rating",
        F.coalesce(F.col("ctrbyprops"), F.lit(0.0)).alias("ctrbyprops"),
    )


def item_action_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    mix = item_ops.item_action_mix(c.item_stats).withColumnRenamed("item", "impression")
    names = [f"{code}_at_rate" for code, _ in item_ops.ITEM_ACTION_CODES]
    j = c.candidates.join(mix, "impression", "left").withColumns(
        {n: F.coalesce(F.col(n), F.lit(0.0)) for n in names}
    )
    j = aff.rank_columns(j, names)
    return j.select(*CAND_KEY, *names, *[f"{n}_rank" for n in names])


def attach_item_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    scores = item_ops.impression_score(c.log).withColumnRenamed("item", "impression")
    svd = cat_ops.item_property_svd(spark, c.catalogue).withColumn(
        "impression", cat_ops.item_key("item_id")
    ).drop("item_id")
    names = ["impression_score"] + [f"prop_svd_{k}" for k in range(1, 11)]
    j = c.candidates.join(scores, "impression", "left").join(svd, "impression", "left")
    return j.select(*CAND_KEY, *[F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in names])


# Item statistics --------------------------------------------------------


def impression_score(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return item_ops.impression_score(c.log)


def coclick_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return c.coclick_edges.select("item", "neighbour", F.col("n").cast("bigint"))


def transition_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return c.transition_likelihood.select(
        "reference", "last_reference", F.col("n").cast("bigint"), "likelihood"
    )


def transition_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return item_ops.transition_posterior(c.transition_likelihood)


def approx_distinct_sessions_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return item_ops.click_sessions(c.session_items)


def item_dwell_after(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return item_ops.item_dwell_after(c.item_stats)


def item_gap_before(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return item_ops.item_gap_before(c.item_stats)


def direct_click_count(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return item_ops.direct_click_count(c.item_stats)


def dropout_rates(spark: SparkSession, data_dir: str, viewed_only: bool = False) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return item_ops.dropout_rates(c.item_stats, viewed_only)


def item_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    return item_ops.item_click_rate(c.item_stats)


# Heuristic scoring, metrics and export ------------------------------------


def heuristic_scores(c: ClickLog, is_train: int, keep_bare: bool = False) -> DataFrame:
    """Candidates of one log scored s = 2 * is_last + clickouted (a fixed baseline).

    With ``keep_bare`` targets without a slate have one row, without a position.
    """
    targets = c.targets.filter(F.col("is_train") == is_train)
    df = _session_joined(c, cand_ops.explode_slates(targets, keep_bare)).withColumn(
        "is_last", (F.col("impression") == F.col("last_reference")).cast("int")
    )
    return df.withColumn("s", (2 * F.col("is_last") + F.col("clickouted")).cast("int"))


def mean_reciprocal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    scored = heuristic_scores(c, 1, keep_bare=True)
    return metric_ops.mean_reciprocal_rank(scored, "s").select("split", "targets", "mrr")


def ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    scored = heuristic_scores(c, 1, keep_bare=True)
    return metric_ops.ndcg_at_k(scored, (1, 3, 5), "s").select("split", "k", "targets", "ndcg")


def global_score_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    scored = heuristic_scores(c, 0).select(*CAND_KEY, "s")
    scored = stored(scored, "scored-candidates")
    return metric_ops.global_average_rank(scored, "s").select(*CAND_KEY, "s", "score_rank")


def recommendation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClickLog(spark, data_dir)
    scored = heuristic_scores(c, 0, keep_bare=True)
    return export_ops.recommendation_lists(scored, "s").select(
        *TARGET_KEY, "user_id", "item_recommendations"
    )


def fill_submission(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Answer the template with the heuristic lists; write it as CSV to ``path``.

    Returns the written answer, read back.
    """
    c = ClickLog(spark, data_dir)
    scored = heuristic_scores(c, 0)
    lists = export_ops.recommendation_lists(scored, "s")
    answer = export_ops.fill_submission(c.template, lists)
    path = path or output_path(spark, "submission_heuristic", data_dir)
    write_csv(answer, path)
    return read_csv(spark, path, answer.schema)


def popular_items_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Template answered by log-wide click popularity, ties by slate position."""
    c = ClickLog(spark, data_dir)
    clicks = c.item_stats.select(F.col("item").alias("impression"), "clicks")
    scored = (
        c.candidates.filter(F.col("is_train") == 0)
        .join(clicks, "impression", "left")
        .withColumn("pop", F.coalesce(F.col("clicks"), F.lit(0)))
    )
    lists = export_ops.recommendation_lists(scored, "pop")
    return export_ops.fill_submission(c.template, lists)


def session_city_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """City changes before each target and whether it is in the first city."""
    c = ClickLog(spark, data_dir)
    return sess_ops.city_switches(c.log)


# Trends ---------------------------------------------------------------------


def slate_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How dear each displayed item is within its slate, and in its city that day."""
    c = ClickLog(spark, data_dir)
    return trends.price_percentiles(c.log, c.candidates)


def item_popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and impressions of each item per day, with three-day means."""
    return trends.popularity_trend(ClickLog(spark, data_dir).log)


# Audit, click model and history of users ---------------------------------------


def audit_event_log(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """How often each check of the raw tables fails.

    Every faulty row goes to the quarantine table at ``path``, once for each check it fails,
    with the names of its table and of the check. A rerun replaces the table.
    """
    c = ClickLog(spark, data_dir)
    faults = {
        "train_log": audit.log_faults(c.train_raw, c.test_raw, c.items_raw, c.partitions),
        "test_log": audit.log_faults(c.test_raw, c.train_raw, c.items_raw, c.partitions),
        "submission_template": audit.template_faults(c.template, c.test_raw),
    }
    every = None
    for name, rows in faults.items():
        rows = rows.withColumn("table_name", F.lit(name))
        every = rows if every is None else every.unionByName(rows, allowMissingColumns=True)
    path = path or output_path(spark, "quarantine", data_dir)
    write_table(every, path)
    checks = {name: audit.LOG_CHECKS for name in ("train_log", "test_log")}
    checks["submission_template"] = audit.TEMPLATE_CHECKS
    return audit.fault_counts(spark.read.schema(every.schema).parquet(path), checks)


def position_click_model(
    spark: SparkSession, data_dir: str, rounds: int = click_model.ROUNDS
) -> DataFrame:
    """How often each position is looked at and how attractive each item is."""
    log = ClickLog(spark, data_dir).log
    clicks = log.where((F.col("action_type") == CLICKOUT) & (F.col("is_y") == 0))
    return click_model.position_click_model(clicks.where("reference is not null"), rounds)


def earlier_session_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each target's user did with its displayed items in earlier sessions."""
    return returning.earlier_session_history(ClickLog(spark, data_dir).log)


def touched_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much displayed items resemble the others that the session looked at."""
    c = ClickLog(spark, data_dir)
    return similarity.touched_item_similarity(c.log, c.catalogue)
