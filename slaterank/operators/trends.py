"""How prices and popularity compare over time: price percentiles and daily item counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slaterank.functions.kernels import CLICKOUT, SECONDS_PER_DAY

SLATE = ["session_id", "step"]
MARKET = ["city", "day"]


def utc_day(timestamp: str = "timestamp") -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(F.col(timestamp) / SECONDS_PER_DAY).cast("int"))


def price_shares(prices: DataFrame, group: list[str], out: str) -> DataFrame:
    """(group, price, ``out``): the share of the group's prices below each price, plus half
    of the share that equals it.

    Prices are counted first, so a group costs one row per distinct price, however many
    slates it has.
    """
    counts = prices.where("price is not null").groupBy(*group, "price").agg(F.count("*").alias("n"))
    up_to = F.sum("n").over(Window.partitionBy(*group).orderBy("price"))
    total = F.sum("n").over(Window.partitionBy(*group))
    return counts.select(*group, "price", ((up_to - F.col("n") / 2) / total).alias(out))


def price_percentiles(log: DataFrame, candidates: DataFrame) -> DataFrame:
    """Percentile of each candidate's price in its slate and among all slates shown for
    the same city on the same UTC day.

    A candidate without a price has no percentile, and counts in none.
    """
    own = Window.partitionBy(*SLATE).orderBy("price")
    same, slate = Window.partitionBy(*SLATE, "price"), Window.partitionBy(*SLATE)
    priced = F.col("price").isNotNull()
    # Missing prices sort first and are taken off the count of lower ones.
    missing = F.count_if(~priced).over(slate)
    lower = F.rank().over(own) - 1 - missing
    share = (lower + F.count("*").over(same) / 2) / F.count("price").over(slate)
    ranked = candidates.select(
        *SLATE, "position", "city", "price", utc_day().alias("day"),
        F.when(priced, share).alias("slate_percentile"),
    )
    shown = log.where(F.col("action_type") == CLICKOUT).select(
        "city", utc_day().alias("day"), "price_list", F.posexplode("impression_list")
    )
    prices = shown.select(*MARKET, F.get("price_list", F.col("pos")).alias("price"))
    market = price_shares(prices, MARKET, "city_day_percentile")
    return ranked.join(market, [*MARKET, "price"], "left").select(
        *SLATE, "position", "slate_percentile", "city_day_percentile"
    )


def popularity_trend(log: DataFrame, days: int = 3) -> DataFrame:
    """Clicks and impressions of each item per UTC day, and their means over the last
    ``days`` calendar days; a day without a row counts as 0.

    Clicks on targets are left out, as they are what a model has to predict.
    """
    clickouts = log.where(F.col("action_type") == CLICKOUT).withColumn("day", utc_day())
    clicks = clickouts.where("is_y = 0 and reference is not null").select(
        F.col("reference").alias("item"), "day", F.lit(1).alias("click")
    )
    shown = clickouts.select(F.explode("impression_list").alias("item"), "day", F.lit(0).alias("click"))
    daily = clicks.unionByName(shown).groupBy("item", "day").agg(
        F.sum("click").alias("clicks"), F.count_if(F.col("click") == 0).alias("impressions")
    )
    recent = Window.partitionBy("item").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    means = {f"{c}_avg_{days}d": F.sum(c).over(recent) / days for c in ("clicks", "impressions")}
    return daily.withColumns(means)
