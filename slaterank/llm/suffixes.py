"""Removing long passages that repeat anywhere in the corpus, to the byte.

A byte goes if a string of ``LENGTH`` bytes covers it that also starts elsewhere. The
text that no other text can share is set aside first (``_runs``), without loss. The other
strings are put in order by a difference cover of period three: of every three places in
a text two are sampled, so any two places, moved on by at most two bytes, are both
sampled. The steps are

1. name each sampled place by a 64-bit hash of its first ``NAMED`` bytes;
2. sort the triples of names that follow each other and occur twice or more, and let
   their ranks be new names, which reach ``REACH`` bytes; as a triple has 192 bits,
   unequal strings stay apart;
3. merge in the places that are not sampled: a place is known by the name of a sampled
   one up to two bytes on, and by the bytes left over before and after it;
4. bring equal strings next to each other; those with a neighbour repeat.

Equal texts are ordered once and counted. Ranks are given to distinct triples only, each
range of them in its own task, so a string that is everywhere is no large group. The rows
that are sorted are as many as the bytes around the edges of shared passages.

What is set aside: each string is marked by the least hash of the ``GRAM``-byte strings
in it, so equal strings have equal marks. Neighbouring starts with one mark form a run. A
mark found once has no repeats. Runs that are equal to the last byte repeat as a whole,
and one of them stands for all where a mark also has other runs.

Defined cases: a NULL text is empty; texts shorter than ``LENGTH`` lose nothing; equal
rows remove each other's long strings; overlapping copies within one text count; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from slaterank.session import scratch, setting, stored

LENGTH = 400
REACH = LENGTH - 4
# A triple of names reaches REACH bytes.
NAMED = REACH // 3
PIECE = 200_000
GRAM = 300
# Texts that a Python worker gets at once; it and the JVM hold several copies of them.
BATCH = ("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
FACTOR = 0x9E3779B97F4A7C15
CUT = "struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary>"


@cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of ``FACTOR``, those of its inverse modulo 2**64, and a number per byte."""
    power = lambda x: np.multiply.accumulate(np.r_[np.uint64(1), np.full(PIECE + LENGTH, x, "u8")])
    numbers = np.random.default_rng(5).integers(1, 1 << 63, 256, "u8")
    return power(FACTOR), power(pow(FACTOR, -1, 1 << 64)), numbers


def hashes_of(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of each string of ``length`` bytes in ``data``."""
    powers, inverse, numbers = _powers()
    sums = np.r_[np.uint64(0), np.cumsum(numbers[data] * powers[: len(data)])]
    hashes = (sums[length:] - sums[:-length]) * inverse[: len(data) - length + 1]
    return (hashes ^ hashes >> np.uint64(32)) * np.uint64(FACTOR)


def marks(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least hash of the ``GRAM``-byte strings in each string of ``LENGTH`` bytes,
    and the hashes."""
    hashes = hashes_of(data, GRAM)
    width, n = LENGTH - GRAM + 1, len(hashes)
    # A window is the end of one block and the start of the next.
    blocks = np.r_[hashes, np.full(-n % width, ~np.uint64(0))].reshape(-1, width)
    to_here = np.minimum.accumulate(blocks, 1).ravel()
    from_here = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(from_here[: n - width + 1], to_here[width - 1 : n]), hashes


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each text: first start, number of starts, mark, hash of their bytes,
    and whether the marked string is in them twice, so that they may repeat themselves."""
    names = ["text_id", "copies", "at", "n", "mark", "span", "loops"]
    for batch in batches:
        for text_id, copies, raw in zip(*(c.to_pylist() for c in batch.columns)):
            for start in range(0, len(raw) - LENGTH + 1, PIECE):
                piece = raw[start : start + PIECE + LENGTH - 1]
                mark, hashes = marks(np.frombuffer(piece, "u1"))
                edges = np.r_[0, np.flatnonzero(np.diff(mark)) + 1, len(mark)]
                at, n = edges[:-1], np.diff(edges)
                ends = list(zip(at.tolist(), edges[1:].tolist()))
                spans = [xxh3_64_intdigest(piece[a : b + LENGTH - 1]) for a, b in ends]
                loops = [
                    np.count_nonzero(hashes[a : b + LENGTH - GRAM] == mark[a]) > 1 for a, b in ends
                ]
                same = [np.full(len(at), text_id), np.full(len(at), copies)]
                keys = [mark[at].view("i8"), np.array(spans, "u8").view("i8")]
                columns = [pa.array(c) for c in (*same, at + start, n, *keys, loops)]
                yield pa.RecordBatch.from_arrays(columns, names)


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the given runs of each text; runs that touch are one region."""
    for batch in batches:
        for text_id, raw, runs in zip(*(c.to_pylist() for c in batch.columns)):
            joined: list[list[int]] = []
            for at, n in sorted((r["at"], r["n"]) for r in runs):
                if joined and joined[-1][1] == at:
                    joined[-1][1] += n
                else:
                    joined.append([at, at + n])
            for at, end in joined:
                row = {"in_text": text_id, "from": at, "text": raw[at : end + LENGTH - 1]}
                yield pa.RecordBatch.from_pylist([row])


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sampled places of each text that can tell a string: their triple of names, the
    two bytes before them, the four after their reach, and the bytes left in the text."""
    columns = ["text_id", "at", "left", "a", "b", "c", "before", "after"]
    for batch in batches:
        for text_id, raw in zip(batch["text_id"].to_pylist(), batch["text"].to_pylist()):
            size = len(raw)
            data = np.frombuffer(b"\0\0" + raw + bytes(LENGTH), "u1")
            last = size - LENGTH + 2
            for start in range(0, last + 1, PIECE):
                at = np.arange(start, min(start + PIECE, last + 1))
                at = at[at % 3 > 0]
                names = hashes_of(data[start + 2 : start + PIECE + REACH + 1], NAMED).view("i8")
                word = lambda first, n, at=at: sum(
                    data[at + 2 + first + k].astype("i8") << 8 * (n - 1 - k) for k in range(n)
                )
                triple = [names[at - start + k * NAMED] for k in range(3)]
                around = [word(-2, 2), word(REACH, 4)]
                found = [np.full(len(at), text_id), at, size - at, *triple, *around]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], columns)


def _rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers sorted triples; ranges of triples come in the order of their tasks."""
    from pyspark import TaskContext

    rank = TaskContext.get().partitionId() << 40
    for batch in batches:
        ranks = pa.array(np.arange(rank, rank + batch.num_rows))
        rank += batch.num_rows
        yield pa.RecordBatch.from_arrays([*batch.columns, ranks], ["a", "b", "c", "rank"])


def _ranked(triples: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``triples`` with the rank of each as its ``name``; those found once are left out,
    as no string that starts with them repeats."""
    triples = keep(triples, "triples")
    key = ["a", "b", "c"]
    ranks = (
        triples.groupBy(*key)
        .count()
        .where("count > 1")
        .select(*key)
        .repartitionByRange(*key)
        .sortWithinPartitions(*key)
        .mapInArrow(_rank, "a long, b long, c long, rank long")
    )
    named = triples.join(keep(ranks, "ranks"), key).drop(*key)
    return named.withColumnRenamed("rank", "name")


def repeated_starts(texts: DataFrame) -> DataFrame:
    """(text_id, start) of every string of ``LENGTH`` bytes that starts elsewhere too.

    ``texts`` has text_id and text (binary).
    """
    schema = "text_id long, at long, left long, a long, b long, c long, before long, after long"
    sampled = texts.select("text_id", "text").mapInArrow(_sampled, schema)
    # A string that starts k bytes before a sampled place is known by that place's name,
    # the k bytes before it and the 4 - k bytes after its reach.
    strings = [
        F.struct(
            F.lit(k).alias("moved"),
            (F.col("at") - k).alias("start"),
            F.when(
                (F.col("at") >= k) & (F.col("left") >= LENGTH - k),
                F.shiftleft(F.col("before").bitwiseAND((1 << 8 * k) - 1), 32)
                + F.shiftright(F.col("after"), 8 * k),
            ).alias("rest"),
        )
        for k in range(3)
    ]
    key = ["name", "moved", "rest"]
    with scratch(texts.sparkSession) as keep:
        with scratch(texts.sparkSession) as keep_names:
            merged = keep(
                _ranked(sampled, keep_names)
                .select("text_id", "name", F.explode(F.array(*strings)).alias("string"))
                .where("string.rest is not null")
                .select("text_id", "name", "string.*"),
                "strings",
            )
        # Stored, so that a string with very many rows can be split in the join.
        often = keep(merged.groupBy(*key).count().where("count > 1").select(*key), "often")
        found = merged.join(often, key, "left_semi").select("text_id", "start").distinct()
        return stored(found, "repeated-starts")


def repeated_runs(texts: DataFrame) -> DataFrame:
    """(text_id, at, n): from ``at`` on, ``n`` strings in a row that start elsewhere too.

    ``texts`` has distinct texts: text_id, text (binary) and copies.
    """
    schema = "text_id long, copies long, at long, n long, mark long, span long, loops boolean"
    with scratch(texts.sparkSession) as keep:
        with scratch(texts.sparkSession) as keep_runs:
            every = texts.select("text_id", "copies", "text").mapInArrow(_runs, schema)
            runs = keep_runs(every, "runs")
            often = (
                runs.groupBy("mark")
                .agg(
                    F.sum("copies").alias("seen"),
                    ((F.min("span") < F.max("span")) | F.max("loops")).alias("mixed"),
                )
                .where("seen > 1 or mixed")
                .drop("seen")
            )
            shared = keep(runs.join(often, "mark"), "shared-runs")
        spans = keep(
            shared.groupBy("mark", "span", "mixed").agg(
                F.sum("copies").alias("seen"), F.min(F.struct("text_id", "at", "n")).alias("run")
            ),
            "spans",
        )
        whole = shared.join(spans.where("seen > 1"), ["mark", "span"], "left_semi")
        unsure = (
            spans.where("mixed")
            .groupBy("run.text_id")
            .agg(F.collect_list(F.struct("run.at", "run.n")).alias("runs"))
        )
        regions = keep(
            texts.join(unsure, "text_id")
            .select("text_id", "text", "runs")
            .mapInArrow(_regions, "in_text long, from long, text binary")
            .select("*", F.monotonically_increasing_id().alias("text_id")),
            "regions",
        )
        single = repeated_starts(regions).join(regions.drop("text"), "text_id")
        found = whole.select("text_id", "at", "n").unionByName(
            single.select(
                F.col("in_text").alias("text_id"),
                (F.col("from") + F.col("start")).alias("at"),
                F.lit(1).cast("long").alias("n"),
            )
        )
        return stored(found, "repeated-runs")


def cut_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``cut``: what is left of each text, as bytes, and what went."""
    digest = F.sha2(F.coalesce(F.col(f"doc.`{text}`"), F.lit("")).cast("binary"), 256)
    rows = docs.select(F.struct("*").alias("doc")).withColumn("digest", digest)
    with scratch(docs.sparkSession) as keep, setting(docs.sparkSession, *BATCH):
        texts = keep(
            rows.where(F.octet_length(f"doc.`{text}`") >= LENGTH)
            .groupBy("digest")
            .agg(
                F.first(F.col(f"doc.`{text}`").cast("binary")).alias("text"),
                F.count("*").alias("copies"),
            )
            .withColumn("text_id", F.monotonically_increasing_id()),
            "texts",
        )
        runs = repeated_runs(texts).groupBy("text_id")
        found = runs.agg(F.collect_list(F.struct("at", "n")).alias("runs"))
        found = found.join(texts.select("text_id", "digest"), "text_id").drop("text_id")
        found = stored(found, "repeats")

    @F.arrow_udf(CUT)
    def cut(raw: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for text, at in zip(raw, runs):
            data = np.frombuffer(text.as_py() or b"", "u1")
            edges = np.zeros(len(data) + 1, "i8")
            if at.is_valid:
                start, n = (c.to_numpy() for c in at.values.flatten())
                np.add.at(edges, start, 1)
                np.add.at(edges, start + n + LENGTH - 1, -1)
            gone = np.cumsum(edges)[:-1] > 0
            spans = int(np.count_nonzero(np.diff(gone.astype("i1"), prepend=0) == 1))
            out.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        columns = [pa.array([row[i] for row in out], k) for i, k in enumerate(kinds)]
        return pa.StructArray.from_arrays(columns, ["n_bytes", "n_removed", "n_spans", "kept"])

    columns = [F.col(f"doc.`{c}`").alias(c) for c in docs.columns if c != "cut"]
    return rows.join(found, "digest", "left").select(
        *columns, cut(F.col(f"doc.`{text}`").cast("binary"), F.col("runs")).alias("cut")
    )


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to passages of 400 bytes that occur twice or more."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return cut_repeats(docs).select(
        "doc_id",
        "cut.n_bytes",
        "cut.n_removed",
        "cut.n_spans",
        F.sha2("cut.kept", 256).alias("kept_sha256"),
    )
