"""How often each slate position is looked at, and how attractive each item is.

A click needs two things: that the user looks at the position and that the item appeals.
The position-based click model gives each its own probability and fits both by expectation
maximisation (Chuklin, Markov and de Rijke, "Click Models for Web Search", 2015). An item's
appeal is then free of the places where it happened to be shown.

Displays are counted once for each (item, position). A round needs the probabilities of the
round before and those counts, so it is one pass over a table of one row per item and sums
one value for each position. Nothing is shuffled by item again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slaterank.session import scratch, stored

ROUNDS = 20
START = 0.5
# An item's appeal is worked out again from its last stored value in each round.
STORE_EVERY = 10


def display_counts(clicks: DataFrame) -> DataFrame:
    """(item, position, displays, clicks) over slates with their clicked item.

    ``clicks`` has ``impression_list`` and ``reference``. Only the first place that shows the
    clicked item counts as clicked.
    """
    shown = clicks.select(
        F.array_position("impression_list", F.col("reference")).alias("clicked"),
        F.posexplode("impression_list").alias("place", "item"),
    )
    position = (F.col("place") + 1).alias("position")
    return shown.groupBy("item", position).agg(
        F.count("*").alias("displays"),
        F.sum((F.col("clicked") == F.col("place") + 1).cast("long")).alias("clicks"),
    )


def _given_no_click(wanted: Column, other: Column) -> Column:
    """Probability of one of the two causes although there was no click."""
    return wanted * (1 - other) / (1 - wanted * other)


def _appeal_after(looked: list[list[float]]) -> Column:
    """An item's appeal after a round for each of the position probabilities in ``looked``."""

    def one_round(appeal: Column, look: Column) -> Column:
        def add(total: Column, cell: Column) -> Column:
            missed = cell.displays - cell.clicks
            at = F.get(look, cell.position - 1)
            share = F.when(missed > 0, missed * _given_no_click(appeal, at)).otherwise(0.0)
            return total + cell.clicks + share

        return F.aggregate("cells", F.lit(0.0), add) / F.col("displays")

    if not looked:
        return F.col("appeal")
    rounds = F.array(*[F.array(*map(F.lit, look)) for look in looked])
    return F.aggregate(rounds, F.col("appeal"), one_round)


def position_click_model(clicks: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(kind, name, displays, clicks, probability) for each position and each item."""
    spark = clicks.sparkSession
    with scratch(spark) as keep:
        counts = keep(display_counts(clicks), "display-counts")
        sums = [F.sum("displays").alias("displays"), F.sum("clicks").alias("clicks")]
        cell = F.struct("position", "displays", "clicks")
        items = counts.groupBy("item").agg(*sums, F.collect_list(cell).alias("cells"))
        items = keep(items.withColumn("appeal", F.lit(START)), "items-0")
        # One row for each place of the longest slate.
        places = counts.groupBy("position").agg(*sums).orderBy("position").collect()
        look, since = [START] * len(places), []
        for n in range(1, rounds + 1):
            appeal = items.select(_appeal_after(since).alias("appeal"), F.explode("cells").alias("cell"))
            at = F.get(F.array(*map(F.lit, look)), F.col("cell.position") - 1)
            missed = F.col("cell.displays") - F.col("cell.clicks")
            share = F.when(missed > 0, missed * _given_no_click(at, F.col("appeal"))).otherwise(0.0)
            seen = appeal.groupBy("cell.position").agg(F.sum(F.col("cell.clicks") + share).alias("looks"))
            looks = {row.position: row.looks for row in seen.collect()}
            since.append(look)
            look = [looks[p.position] / p.displays for p in places]
            if n % STORE_EVERY == 0:
                items = keep(items.withColumn("appeal", _appeal_after(since)), f"items-{n}")
                since = []
        by_item = items.select(
            F.lit("item").alias("kind"), F.col("item").alias("name"), "displays", "clicks",
            _appeal_after(since).alias("probability"),
        )
        rows = [("position", str(p.position), p.displays, p.clicks, x) for p, x in zip(places, look)]
        by_place = spark.createDataFrame(rows, by_item.schema)
        return stored(by_place.union(by_item), "click-model")
