"""Near-duplicate documents by SimHash.

A text's fingerprint has 64 bits. Each bit is the majority of that bit among the
hashes of the text's shingles (runs of four words). Two documents are linked if
their fingerprints differ in at most four bits, and groups are all that links reach.

The comparison is exact. Fingerprints that differ in at most r bits agree in one of
r + 1 blocks of bits, so only fingerprints with an equal block meet. They meet in
tiles of bounded size: numpy takes the exclusive or of all pairs of a pair of tiles
and counts its bits. A large block value is split into tiles by population count,
and pairs of tiles whose counts are further apart than the radius are skipped. Each
pair of tiles returns a spanning star of its links, not all of them.

Defined cases: a NULL or wordless text has fingerprint zero, which links like any
other; fewer words than a shingle are one shingle; a NULL id never names a group
unless all ids of the group are NULL; an empty table gives an empty result. Of
repeated rows with one id and fingerprint, ``drop_near_copies`` keeps one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slaterank.llm.components import connected_components
from slaterank.session import stored

SHINGLE = 4
RADIUS = 4
SEED = 42
TILE = 1024
SHARES = 1000
_BITS = np.unpackbits(np.arange(256, dtype="u1")[:, None], axis=1).astype("i8")
_BYTE = np.arange(8, dtype="i8") * 256


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The SimHash of one text, as a signed 64-bit integer."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    stops = ends[min(shingle, len(words)) - 1 :] - 1
    starts = np.concatenate([[0], ends])[: len(stops)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), stops.tolist())], ">u8"
    )
    seen = np.bincount((hashes.view("u1").reshape(-1, 8) + _BYTE).ravel(), minlength=2048)
    ones = (seen.reshape(8, 256) @ _BITS).ravel()
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return of(text.cast("binary"))


def _blocks(radius: int) -> list[tuple[int, int]]:
    """(first bit, width) of radius + 1 blocks that cover the 64 bits."""
    edges = np.linspace(0, 64, radius + 2).astype(int).tolist()
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def near_pairs(a: np.ndarray, b: np.ndarray, block: int, radius: int) -> np.ndarray:
    """Which of ``a`` and ``b`` are linked and have no earlier block in common."""
    differ = a[:, None] ^ b[None, :]
    near = np.bitwise_count(differ) <= radius
    for first, width in _blocks(radius)[:block]:
        near &= differ & np.uint64(((1 << width) - 1) << first) != 0
    return near


def spanning_links(a: np.ndarray, b: np.ndarray, near: np.ndarray) -> tuple[list, list]:
    """Links that connect what ``near`` connects: each fingerprint and its group's first."""
    rows, columns = near.any(1), near.any(0)
    a, b, near = a[rows], b[columns], near[rows][:, columns]
    values = np.unique(np.concatenate([a, b]))
    at_a, at_b = np.searchsorted(values, a), np.searchsorted(values, b)
    root = np.arange(len(values))
    while len(a):
        old = root.copy()
        of_b = np.where(near, root[at_a][:, None], len(values)).min(0)
        np.minimum.at(root, at_b, of_b)
        of_a = np.where(near, root[at_b][None, :], len(values)).min(1)
        np.minimum.at(root, at_a, of_a)
        if (old == root).all():
            break
    moved = root != np.arange(len(values))
    return values[moved].view("i8").tolist(), values[root[moved]].view("i8").tolist()


def near_links(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits.

    ``prints`` has one row per distinct ``fingerprint``.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: tuple[list, list] = ([], [])
            sides = [batch["one"], batch["other"]]
            for block, *pair in zip(batch["block"].to_pylist(), *sides):
                a, b = (x.values.to_numpy(zero_copy_only=False).view("u8") for x in pair)
                near = near_pairs(a, b, block, radius)
                for known, more in zip(found, spanning_links(a, b, near)):
                    known.extend(more)
            columns = [pa.array(x, pa.int64()) for x in found]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b"])

    fp = F.col("fingerprint")
    keys = [
        F.struct(
            F.lit(i).alias("block"),
            F.shiftrightunsigned(fp, first).bitwiseAND((1 << width) - 1).alias("value"),
        )
        for i, (first, width) in enumerate(_blocks(radius))
    ]
    spread = prints.select(fp, F.explode(F.array(*keys)).alias("key")).select("key.*", fp)
    large = stored(
        spread.groupBy("block", "value").count().where(F.col("count") > tile), "large-blocks"
    )
    parts = F.ceil(F.col("count") / tile)
    band = F.floor(F.bit_count(fp) / (radius + 1))
    tiles = stored(
        spread.join(large, ["block", "value"], "left")
        .groupBy(
            "block",
            "value",
            F.when(parts.isNull(), 0).otherwise(band).alias("band"),
            F.coalesce(F.pmod(F.xxhash64(fp), parts), F.lit(0)).alias("part"),
        )
        .agg(F.collect_list(fp).alias("prints")),
        "tiles",
    )
    one, other = tiles.alias("one"), tiles.alias("other")
    later = F.struct("one.band", "one.part") <= F.struct("other.band", "other.part")
    # Bands are one wider than the radius, so counts in bands further apart than one
    # differ by more than the radius.
    close = F.col("other.band") - F.col("one.band") <= 1
    some = (F.size("one.prints") > 1) | (F.col("one.band") != F.col("other.band")) | (
        F.col("one.part") != F.col("other.part")
    )
    same = [F.col(f"one.{c}") == F.col(f"other.{c}") for c in ("block", "value")]
    return (
        one.join(other, [*same, later, close, some])
        .select("one.block", F.col("one.prints").alias("one"), F.col("other.prints").alias("other"))
        .mapInArrow(compare, "a long, b long")
    )


def near_copy_groups(printed: DataFrame, doc_id: str = "doc_id", radius: int = RADIUS) -> DataFrame:
    """One row per distinct ``fingerprint`` of ``printed``: its group and who stays.

    ``rows`` counts the fingerprint's rows. ``component_id`` is the smallest id of the
    group, ``keeper`` the fingerprint of that document and ``keeper_rows`` the number of
    rows with its id and fingerprint.
    """
    first = F.struct(
        F.col("id").isNull().alias("unnamed"), "id", F.col("fingerprint").alias("keeper"), "n"
    )
    prints = stored(
        printed.groupBy("fingerprint", F.col(doc_id).alias("id"))
        .agg(F.count("*").alias("n"))
        .groupBy("fingerprint")
        .agg(F.min(first).alias("first"), F.sum("n").alias("rows")),
        "fingerprints",
    )
    groups = stored(connected_components(near_links(prints.select("fingerprint"), radius)), "groups")
    linked = prints.join(groups, F.col("fingerprint") == F.col("node"))
    firsts = linked.groupBy("component").agg(F.min("first").alias("group_first"))
    of_linked = groups.join(firsts, "component").select("node", "group_first")
    return prints.join(of_linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "rows", F.coalesce("group_first", "first").alias("first")
    ).select(
        "fingerprint",
        "rows",
        F.col("first.id").alias("component_id"),
        F.col("first.keeper").alias("keeper"),
        F.col("first.n").alias("keeper_rows"),
    )


def join_by_fingerprint(printed: DataFrame, groups: DataFrame) -> DataFrame:
    """Each row of ``printed`` with its fingerprint's row of ``near_copy_groups``.

    The rows of a frequent fingerprint are dealt to several tasks, none of which gets more
    than about a ``SHARES``-th of the table for it. At most ``SHARES`` fingerprints are that
    frequent, so their list is always short enough to broadcast.
    """
    groups = stored(groups, "groups-by-fingerprint")
    parts = F.ceil(F.col("rows") * SHARES / F.lit(max(1, printed.count()))).cast("int")
    frequent = groups.where(parts > 1).select("fingerprint", parts.alias("parts"))
    part = F.coalesce(F.pmod(F.spark_partition_id(), F.col("parts")), F.lit(0))
    dealt = printed.join(F.broadcast(frequent), "fingerprint", "left").withColumn("part", part)
    spread = groups.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.drop("parts").join(spread.drop("rows"), ["fingerprint", "part"]).drop("part")


def drop_near_copies(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle: int = SHINGLE,
    radius: int = RADIUS,
) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id."""
    whole = docs.select(F.struct("*").alias("doc"))
    printed = stored(
        whole.select(
            "doc",
            F.col(f"doc.`{doc_id}`").alias("id"),
            fingerprints(F.col(f"doc.`{text}`"), shingle).alias("fingerprint"),
        ),
        "fingerprinted",
        compression="zstd",
    )
    groups = near_copy_groups(printed.select("id", "fingerprint"), "id", radius)
    kept = join_by_fingerprint(printed, groups).where(
        (F.col("fingerprint") == F.col("keeper")) & F.col("id").eqNullSafe(F.col("component_id"))
    )
    once = kept.where("keeper_rows = 1").select("doc.*")
    repeated = kept.where("keeper_rows > 1").dropDuplicates(["id", "fingerprint"])
    return once.union(repeated.select("doc.*"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near copies it belongs to."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    printed = stored(
        docs.select("doc_id", fingerprints(F.col("text")).alias("fingerprint")), "fingerprinted"
    )
    groups = near_copy_groups(printed).select("fingerprint", "rows", "component_id")
    return join_by_fingerprint(printed, groups).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
