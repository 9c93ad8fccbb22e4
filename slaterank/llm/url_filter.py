"""Allowing and blocking urls by a list of host and path rules.

A rule names a host and the beginning of a path. It fits a url whose host is the
rule's or a subdomain of it and whose path starts with the rule's. Of several fitting
rules the longest wins, then the one with the longer host, then a block.

Each url has a few possible keys: the ends of its host with as many labels as some
rule has, with the beginnings of its path that are as long as some rule's. A blocked
Bloom filter of the rules sorts out nearly all keys that no rule has; an exact join
on host and path removes what passes wrongly. The filter has at most ``MOST_BLOCKS``
blocks, so it can be sent to every task whatever the length of the list; a longer
list only lets more keys through to the join.

Defined cases: a url that is NULL or lacks ``://`` has an empty host and path; urls
without a rule are allowed; an empty list allows everything; repeated urls are judged
once and all kept. Columns of the rules other than host, path and verdict are ignored,
and input columns named like an output column are replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slaterank.session import stored

MOST_BLOCKS = 1 << 20
RULES_PER_BLOCK = 16
LANES = 8
# One odd multiplier for each 32-bit lane of a block.
MULTIPLIERS = [(0x9E3779B1 * (2 * i + 1)) % (1 << 30) | 1 for i in range(LANES)]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def canonical(url: Column) -> tuple[Column, Column]:
    """Host and path of ``url``, without query and fragment."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def _place(blocks: int) -> tuple[Column, Column]:
    """Block and low half of a key's hash."""
    key = F.xxhash64("host", "path")
    return F.pmod(F.shiftrightunsigned(key, 32), F.lit(blocks)), key.bitwiseAND((1 << 32) - 1)


def build_filter(rules: DataFrame, blocks: int) -> np.ndarray:
    """The Bloom filter: for each block eight lanes of 32 bits, a bit of each per rule."""
    block, low = _place(blocks)
    bits = [
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftright((low * {m}L) & 4294967295L, 27) as int))"))
        for m in MULTIPLIERS
    ]
    rows = (
        rules.select(block.alias("block"), low.alias("low"))
        .groupBy("block")
        .agg(*[b.alias(f"lane{i}") for i, b in enumerate(bits)])
        .toArrow()
    )
    lanes = np.zeros((blocks, LANES), "u4")
    if rows.num_rows:
        columns = [rows[f"lane{i}"].to_numpy() for i in range(LANES)]
        lanes[rows["block"].to_numpy()] = np.stack(columns, 1)
    return lanes


def _possible(lanes) -> Column:
    """Whether the filter has the key in columns host and path."""

    @F.arrow_udf("boolean")
    def test(block: pa.Array, low: pa.Array) -> pa.Array:
        held = lanes.value[block.to_numpy()]
        key = low.to_numpy().astype("u8")[:, None] * np.array(MULTIPLIERS, "u8")
        bit = (key & np.uint64(0xFFFFFFFF)) >> np.uint64(27)
        return pa.array((held >> bit.astype("u4") & 1).all(1))

    return test(*_place(len(lanes.value)))


def apply_rules(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (NULL if none fits) and ``verdict``."""
    rules = stored(
        rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict")
        .na.drop()
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict")),
        "url-rules",
    )
    n, lengths, labels = rules.agg(
        F.count("*"),
        F.collect_set(F.length("path")),
        F.collect_set(F.size(F.split("host", r"\."))),
    ).first()
    blocks = min(MOST_BLOCKS, 1 << (n // RULES_PER_BLOCK).bit_length())
    lanes = pages.sparkSession.sparkContext.broadcast(build_filter(rules, blocks))

    host, path = canonical(F.col(url))
    columns = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    split = pages.select(*columns, host.alias("host"), path.alias("path"))
    urls = split.select(F.col("host").alias("url_host"), F.col("path").alias("url_path")).distinct()
    parts = F.split("url_host", r"\.")
    keys = (
        urls.withColumn("labels", F.explode(F.array(*map(F.lit, labels)).cast("array<int>")))
        .where(F.size(parts) >= F.col("labels"))
        .withColumn("length", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")))
        .where(F.length("url_path") >= F.col("length"))
        .select(
            "url_host",
            "url_path",
            F.array_join(F.slice(parts, -F.col("labels"), F.col("labels")), ".").alias("host"),
            F.substring("url_path", F.lit(1), F.col("length")).alias("path"),
        )
    )
    fitting = keys.where(_possible(lanes)).join(rules, ["host", "path"])
    rank = F.struct(F.length("host") + F.length("path"), F.length("host"))
    best = fitting.groupBy("url_host", "url_path").agg(
        F.max_by(F.struct(F.concat("host", "path").alias("rule"), "verdict"), rank).alias("best")
    )
    return split.join(
        best, (F.col("host") == F.col("url_host")) & (F.col("path") == F.col("url_path")), "left"
    ).select(
        *columns,
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
    )
