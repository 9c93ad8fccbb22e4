"""Candidate expansion and the features that live inside one slate.

``explode_slates`` turns each target into one row per displayed item. The
explode keeps the target table's partitioning by session, so the slate
windows that follow (``partitionBy(session_id, step)``) need no shuffle when
they are applied directly to the exploded rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slaterank.functions.kernels import avg_rank, safe_div

SLATE = ["session_id", "step"]


def slate_window() -> Window:
    """All candidates of one target."""
    return Window.partitionBy(*SLATE)


def explode_slates(targets: DataFrame, keep_bare: bool = False) -> DataFrame:
    """One row per (target, 0-based position) with its impression and price.

    Adds ``position``, ``impression``, ``price``, ``n_imps``, ``pos``,
    ``pos_rate`` and the label ``clicked`` (1 if a train target's reference
    equals the impression exactly; always 0 on test). Repeated items in a
    slate give one row per position. With ``keep_bare`` a target without a slate gives one
    row without a position.
    """
    explode = F.posexplode_outer if keep_bare else F.posexplode
    exploded = targets.select("*", explode("impression_list").alias("position", "impression"))
    position = F.col("position")
    clicked = F.when(
        F.col("is_train") == 1,
        F.coalesce((F.col("impression") == F.col("reference")).cast("int"), F.lit(0)),
    ).otherwise(0)
    return exploded.withColumns(
        {
            "position": position.cast("int"),
            "price": F.get(F.col("price_list"), position).cast("bigint"),
            "n_imps": F.size("impression_list").cast("int"),
            "pos": (position + 1).cast("int"),
            "pos_rate": (position / F.size("impression_list")).cast("double"),
            "clicked": clicked.cast("int"),
        }
    )


def slate_price_features(cands: DataFrame) -> DataFrame:
    """Price z-score in the slate (population deviation) and its rank.

    ``price_norm`` is NULL when every price of the slate is equal. The rank is
    taken on the price itself, which has the same order as the z-score but no
    floating-point ties to split.
    """
    mean = F.avg("price").over(slate_window())
    std = F.stddev_pop("price").over(slate_window())
    constant = F.min("price").over(slate_window()) == F.max("price").over(slate_window())
    out = cands.withColumns(
        {
            "price_mean": mean.cast("double"),
            "price_std": std.cast("double"),
            "_constant": constant,
        }
    )
    norm = F.when(
        ~F.col("_constant"),
        safe_div(F.col("price") - F.col("price_mean"), F.col("price_std")),
    )
    rank = F.when(~F.col("_constant"), avg_rank("price", SLATE))
    return out.withColumns({"price_norm": norm, "price_norm_rank": rank}).drop(
        "_constant"
    )


def item_price_means(cands: DataFrame) -> DataFrame:
    """Mean displayed price of each item over all target slates."""
    return cands.groupBy(F.col("impression").alias("item")).agg(
        F.avg("price").alias("item_price_mean")
    )


def discount_rate(cands: DataFrame, price_means: DataFrame) -> DataFrame:
    """Price divided by the item's mean price over all target slates."""
    joined = cands.join(
        price_means.withColumnRenamed("item", "impression"), "impression", "left"
    )
    return joined.withColumn(
        "discount_rate", safe_div(F.col("price"), F.col("item_price_mean"))
    )


def class_zscore(cands: DataFrame, group_col: str, prefix: str) -> DataFrame:
    """Sample-deviation z-score of the price among slate items of one class.

    A one-item class uses a deviation of 1 (giving 0); a deviation of 0
    (equal prices) gives NULL. ``_slate`` holds the prices and classes of the whole slate,
    so no class needs a sort of its own.
    """
    own = F.filter("_slate", lambda item: item[group_col].eqNullSafe(F.col(group_col)))
    out = cands.withColumn("_class", F.transform(own, lambda item: item.price.cast("double")))
    out = out.withColumn("_prices", F.array_compact("_class"))
    alone, n = F.size("_class") == 1, F.size("_prices")
    total = F.aggregate("_prices", F.lit(0.0), lambda sum_, p: sum_ + p)
    mean = f"{prefix}_price_mean"
    out = out.withColumn(mean, F.try_divide(total, n))
    squares = F.aggregate("_prices", F.lit(0.0), lambda sum_, p: sum_ + (p - F.col(mean)) * (p - F.col(mean)))
    std = F.when(alone, 1.0).when(n > 1, F.sqrt(squares / (n - 1)))
    constant = F.array_min("_prices") == F.array_max("_prices")
    out = out.withColumns({f"{prefix}_price_std": std, "_even": constant})
    norm = safe_div(F.col("price") - F.col(mean), F.col(f"{prefix}_price_std"))
    return out.withColumn(f"{prefix}_price_norm", F.when(alone | ~F.col("_even"), norm)).drop(
        "_class", "_prices", "_even"
    )


def price_zscore_by_class(cands: DataFrame) -> DataFrame:
    """Price z-scores among slate items of the same rating and of the same star.

    Expects ``rating`` and ``star`` columns (from the item catalogue).
    """
    slate = F.collect_list(F.struct("price", "rating", "star")).over(slate_window())
    out = class_zscore(cands.withColumn("_slate", slate), "rating", "r")
    return class_zscore(out, "star", "s").drop("_slate")


def neighbour_flags(cands: DataFrame, flag: str) -> DataFrame:
    """Whether the items just above (``_uK``) and below (``_upK``) carry ``flag``.

    ``_uK`` looks K positions up the list (position - K, K = 1..5) and
    ``_upK`` K positions down (position + K, K = 1, 2); 0 past the slate's
    edge. ``<flag>_sum`` adds the seven.
    """
    flagged = F.collect_list(F.when(F.col(flag) == 1, F.col("position"))).over(slate_window())
    out = cands.withColumn("_flagged", flagged)
    places = {f"{flag}_u{k}": F.col("position") - k for k in range(1, 6)}
    places |= {f"{flag}_up{k}": F.col("position") + k for k in (1, 2)}
    cols = {name: F.array_contains("_flagged", place).cast("int") for name, place in places.items()}
    out = out.withColumns(cols).drop("_flagged")
    return out.withColumn(f"{flag}_sum", sum(map(F.col, cols), F.lit(0)).cast("int"))


def slate_zscore(value: str, prefix: str) -> dict[str, Column]:
    """Sample z-score of ``value`` over the slate's non-NULL values.

    NULL when the deviation is NULL or 0. Zero deviation is detected as
    min == max so rounding cannot turn it into a tiny non-zero number.
    """
    mean = F.avg(value).over(slate_window())
    std = F.stddev_samp(value).over(slate_window())
    constant = F.min(value).over(slate_window()) == F.max(value).over(slate_window())
    norm = F.when(~constant, safe_div(F.col(value) - mean, std))
    return {
        f"{prefix}_mean": mean.cast("double"),
        f"{prefix}_std": std.cast("double"),
        f"{prefix}_norm": norm,
    }
