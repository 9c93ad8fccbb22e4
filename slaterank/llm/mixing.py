"""Mixing sources to target weights.

A corpus is mixed by giving each source a share of all words. Words are summed
per source, each source's target follows from its weight and a ceiling on
repetition, and each document is emitted floor(rate) times, plus once more with
a probability equal to the fraction that is left. That last copy is decided by a
seeded hash of the document, so a rerun takes the same copies. Chance can take a source
of few or very long documents far from its target, so each source uses the seed out of
``SEEDS`` whose draws come nearest.

Defined cases: a NULL text has size 0; NULL is a source of its own and comes
last; a source without words has target 0 and emits nothing; rows that repeat
both id and text share their draw; an empty table gives an empty result. Input
columns named like an output column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from slaterank.llm.text import word_count
from slaterank.session import stored

MAX_REPEATS = 3
WEIGHT_CYCLE = 3
SEEDS = 32


def source_targets(
    docs: DataFrame,
    source: str = "source",
    text: str = "text",
    weight_cycle: int = WEIGHT_CYCLE,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """One row per source: its size, its target and its repetition rate.

    Weights are 1, 2, … ``weight_cycle``, repeating in order of the source name.
    The targets add up to the size of the corpus. None exceeds ``max_repeats``
    times its source; what a full source leaves over goes to the others by
    weight. With sources in order of ceiling per weight, the full ones come
    first, so the common level follows from running sums. The windows without a
    key run over this table of sources only.
    """
    rows = docs.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    return _targets(rows, weight_cycle, max_repeats)


def _targets(
    rows: DataFrame, weight_cycle: int = WEIGHT_CYCLE, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """``source_targets`` from the source and size of each document."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    by_room = W.orderBy("room", F.col("source").asc_nulls_last())
    everywhere = W.partitionBy()
    ceiling = F.col("source_size") * F.lit(float(max_repeats))
    leveled = (
        sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % weight_cycle + 1)
        .withColumn("room", ceiling / F.col("weight"))
        .withColumn(
            "level",
            (
                F.sum("source_size").over(everywhere)
                - F.sum(ceiling).over(by_room.rowsBetween(W.unboundedPreceding, 0))
                + ceiling
            )
            / F.sum("weight").over(by_room.rowsBetween(0, W.unboundedFollowing)),
        )
        .withColumn(
            "level",
            F.max(F.when(F.col("room") > F.col("level"), F.col("level"))).over(everywhere),
        )
    )
    target = F.least(ceiling, F.col("level") * F.col("weight"))
    return leveled.select(
        "source",
        "source_size",
        target.alias("target"),
        F.when(F.col("source_size") > 0, target / F.col("source_size"))
        .otherwise(0.0)
        .alias("rate"),
    )


def copies(rate: Column, key: Column, seed: Column) -> Column:
    """floor(rate), plus one with a probability of the fraction."""
    draw = F.pmod(F.xxhash64(seed, key), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("long")


def _with_seeds(targets: DataFrame, rows: DataFrame, seed: int) -> DataFrame:
    """``targets`` with the seed under which each source takes words nearest its target.

    Every document adds its size to one sum for each seed, before anything is shuffled.
    """
    own = targets.select(F.col("source").alias("of"), "target", "rate")
    seeds = F.explode(F.sequence(F.lit(seed), F.lit(seed + SEEDS - 1))).alias("seed")
    drawn = rows.join(own, F.col("source").eqNullSafe(F.col("of"))).select("*", seeds)
    taken = F.sum(F.col("size") * copies(F.col("rate"), F.col("key"), F.col("seed")))
    sums = drawn.groupBy("of", "seed").agg(F.abs(taken - F.first("target")).alias("off"))
    best = sums.groupBy("of").agg(F.min(F.struct("off", "seed")).alias("best"))
    joined = targets.join(best, F.col("source").eqNullSafe(F.col("of")))
    return joined.select(*targets.columns, F.col("best.seed").alias("seed"))


def mix(
    docs: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    seed: int = 42,
    **options: int,
) -> DataFrame:
    """``docs`` with ``source_size``, ``target``, ``rate`` and ``copies`` to emit.

    Texts are read once for their sizes and draws. The table of sources is stored: with its
    size known, the planner sends it to all tasks if it is small, and the documents stay
    where they are.
    """
    key = F.xxhash64(doc_id, text)
    size = word_count(F.col(text))
    rows = docs.select(F.col(source).alias("source"), size.alias("size"), key.alias("key"))
    rows = stored(rows, "document-sizes")
    targets = stored(_targets(rows, **options), "source-targets")
    targets = stored(_with_seeds(targets, rows, seed), "source-seeds")
    own = targets.select(F.col("source").alias("mix_key"), F.struct("*").alias("mix_source"))
    joined = docs.select(F.struct("*").alias("doc"), key.alias("mix_draw")).join(
        own, F.col(f"doc.`{source}`").eqNullSafe(F.col("mix_key"))
    )
    outputs = {c: F.col(f"mix_source.{c}") for c in ("source_size", "target", "rate")}
    outputs["copies"] = copies(outputs["rate"], F.col("mix_draw"), F.col("mix_source.seed"))
    kept = [F.col(f"doc.`{c}`").alias(c) for c in docs.columns if c not in outputs]
    return joined.select(*kept, *[c.alias(name) for name, c in outputs.items()])


def emit(docs: DataFrame) -> DataFrame:
    """Each of ``docs`` as often as the mix takes it, with its own columns only."""
    mixed = mix(docs.select(F.struct("*").alias("input"), "doc_id", "source", "text"))
    times = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    columns = [F.col(f"input.`{c}`").alias(c) for c in docs.columns]
    return mixed.select("input", times.alias("taken")).select(*columns)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document, beside its source's target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    size = word_count(F.col("text"))
    return mix(docs.select("doc_id", "source", "text")).select(
        "doc_id",
        size.alias("size"),
        "source_size",
        "target",
        (size * F.col("copies")).alias("taken"),
    )
