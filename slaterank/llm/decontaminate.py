"""Finding test items inside training documents.

A document holds an item if the Smith-Waterman alignment of their words scores enough.
The score is 1 for a full copy; a changed, missing or added word costs 0.5, a word of the
item not copied also its 1, all per word of the item. So a copy with four fifths of its
words intact passes.

Only passages that can pass are aligned, and none that would pass is left out: a copy of
n words that passes has at most 0.8 n edits, so at least n - 1 - 0.8 n pairs of
neighbouring words are intact, within a passage of 1.8 n words. Only a copy of five words
with another word in each gap has no such pair; there, pairs with one word between count.
An item has more pairs than that search needs, so the ones most frequent in the documents
are left out: any ``k`` pairs that an item leaves out lower the number to look for by ``k``.
Thus ordinary phrases hardly ever start an alignment.

Test items are handled in blocks of bounded size, one after the other and each against all
documents, so the test set may be of any size. A block's pass numbers the words of all texts
once and stores the numbers; counting pairs and searching both read those. Words are runs of letters, digits and underscores in
lower case.

Defined cases: NULL and wordless texts hold no leaks; an item of fewer than five words
cannot be told from ordinary text and is never found; an item found several times in a
document counts once, with its best score; repeated items with one id are one item;
items without an id are told apart by their text and reported with a NULL id;
empty tables give no leaks; texts of any length are searched whole. An input column named
``leaks`` is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slaterank.session import stored

MIN_WORDS = 5
MIN_SCORE = 0.6
PENALTY = 0.5
BLOCK_CHARS = 20_000_000
LEAKS = "array<struct<item_id: long, score: double, first_word: long, last_word: long>>"

_word = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return _word.findall((text or "").lower())


class TestItems:
    """One block of test items and the pairs of words to find them by."""

    __test__ = False

    def __init__(self, items: list[tuple[int | None, str]]):
        split = [(item, words_of(text)) for item, text in dict.fromkeys(items)]
        self.items = [(item, w) for item, w in split if len(w) >= MIN_WORDS]
        self.number: dict[str, int] = {}
        for _, w in self.items:
            for x in w:
                self.number.setdefault(x, len(self.number) + 1)
        self.ids = [self.numbers(w) for _, w in self.items]
        self.known = np.unique(np.concatenate([[0], *map(self.pairs, self.ids)]))
        self.choose_seeds(np.zeros(len(self.known), "i8"))

    def choose_seeds(self, times: np.ndarray) -> None:
        """Search by each item's rarest pairs; ``times`` counts each of ``known`` in the documents."""
        sizes = np.array([len(x) for x in self.ids], "i8")
        edits = (sizes * (1 - MIN_SCORE) / PENALTY + 1e-9).astype("i8")
        intact = sizes - 1 - edits
        frequent = np.maximum(intact, 0) // 2
        self.reach, self.gapped = sizes + edits, intact < 1
        self.needed = np.maximum(intact - frequent, 1)
        found = [np.empty((0, 2), "i8")]
        for i, x in enumerate(self.ids):
            pairs = self.pairs(x)
            rarest = np.argsort(times[np.searchsorted(self.known, pairs)], kind="stable")
            pairs = pairs[rarest[: len(pairs) - frequent[i]]]
            if self.gapped[i]:
                pairs = np.concatenate([pairs, -pairs])
            found.append(np.stack([pairs, np.full(len(pairs), i)], 1))
        pairs, self.owners = np.unique(np.concatenate(found), axis=0).T
        self.seeds, first = np.unique(pairs, return_index=True)
        self.bounds = np.append(first, len(pairs))

    def numbers(self, words: list[str]) -> np.ndarray:
        """The number of each word; 0 for words that no item has."""
        get = self.number.get
        return np.array([get(w, 0) for w in words], "i8")

    def pairs(self, numbers: np.ndarray, step: int = 1) -> np.ndarray:
        """A number for each two words ``step`` apart; 0 if one is in no item."""
        left, right = numbers[:-step], numbers[step:]
        return np.where((left > 0) & (right > 0), left * (len(self.number) + 1) + right, 0)

    def passages(self, numbers: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Items and the passages, from start to end, that may hold a copy of them."""
        if not len(self.seeds):
            return
        pairs = self.pairs(numbers)
        at = np.flatnonzero(pairs)
        pairs = pairs[at]
        if self.gapped.any():
            apart = -self.pairs(numbers, 2)
            more = np.flatnonzero(apart)
            at, pairs = np.concatenate([at, more]), np.concatenate([pairs, apart[more]])
        found = np.minimum(np.searchsorted(self.seeds, pairs), len(self.seeds) - 1)
        hit = self.seeds[found] == pairs
        at, found = at[hit], found[hit]
        first, times = self.bounds[found], self.bounds[found + 1] - self.bounds[found]
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        items, at = self.owners[np.repeat(first, times) + within], np.repeat(at, times)
        order = np.lexsort((at, items))
        items, at = items[order], at[order]
        first = np.arange(len(at))
        last = first + self.needed[items] - 1
        first, last = first[last < len(at)], last[last < len(at)]
        reach = self.reach[items[first]]
        near = (items[first] == items[last]) & (at[last] + 2 - at[first] <= reach)
        first, last, reach = first[near], last[near], reach[near]
        starts = np.maximum(at[last] + 2 - reach, 0)
        ends = np.minimum(at[first] + reach, len(numbers))
        # Passages of one item that overlap are one.
        new = np.ones(len(first), bool)
        new[1:] = (items[first[1:]] != items[first[:-1]]) | (starts[1:] > ends[:-1])
        final = np.append(new[1:], True)[: len(new)]
        yield from zip(items[first[new]].tolist(), starts[new].tolist(), ends[final].tolist())

    def count(self, numbers: np.ndarray) -> np.ndarray:
        """How often a text has each of the ``known`` pairs."""
        pairs = self.pairs(numbers)
        found = np.minimum(np.searchsorted(self.known, pairs), len(self.known) - 1)
        return np.bincount(found[self.known[found] == pairs], minlength=len(self.known))

    def find(self, numbers: np.ndarray) -> list[dict]:
        """The items that a text, given as the numbers of its words, holds a copy of."""
        best: dict[tuple[bool, int], dict] = {}
        for i, start, end in self.passages(numbers):
            item = self.items[i][0]
            key = (item is None, i if item is None else item)
            score, last = align(self.ids[i], numbers[start:end])
            if score >= MIN_SCORE and score > best.get(key, {"score": 0})["score"]:
                best[key] = {
                    "item_id": item,
                    "score": score,
                    "first_word": start,
                    "last_word": start + last,
                }
        return [best[key] for key in sorted(best)]


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment: its score per word of ``item`` and where it ends."""
    row = np.zeros(len(passage) + 1)
    ramp = PENALTY * np.arange(len(row))
    best, end = 0.0, 0
    for word in item:
        step = np.maximum(row - PENALTY, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(passage == word, 1, -PENALTY))
        row = np.maximum.accumulate(step + ramp) - ramp
        if (top := row.max()) > best:
            best, end = float(top), int(row.argmax()) - 1
    return best / len(item), end


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, bool]]:
    """The items with a text, in blocks of about ``BLOCK_CHARS`` characters, and whether
    another block follows."""
    items = benchmark.select(F.col(item_id).alias("item"), F.col(text).alias("text"))
    items = items.na.drop(subset="text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = chars // BLOCK_CHARS + 1
    for k in range(n):
        block = items.where(F.pmod(F.hash("item", "text"), F.lit(n)) == k)
        yield [tuple(r) for r in block.collect()], k + 1 < n


def _numbered(items):
    @F.arrow_udf("binary")
    def number(texts: pa.Array) -> pa.Array:
        rows = (items.value.numbers(words_of(t.as_py())) for t in texts)
        return pa.array([r.astype("<u4").tobytes() for r in rows], pa.binary())

    return number


def _numbers_in(column: pa.Array) -> Iterator[np.ndarray]:
    return (np.frombuffer(v.as_py(), "<u4").astype("i8") for v in column)


def _pair_counts(numbered: DataFrame, items) -> np.ndarray:
    """How often the documents have each pair of the block; its size bounds what is gathered."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(len(items.value.known), "i8")
        for batch in batches:
            for numbers in _numbers_in(batch["numbers"]):
                times += items.value.count(numbers)
        at = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(times[at])], ["pair", "times"])

    parts = numbered.select("numbers").mapInArrow(count, "pair long, times long")
    summed = parts.groupBy("pair").agg(F.sum("times").alias("times")).toArrow()
    times = np.zeros(len(items.value.known), "i8")
    times[summed["pair"].to_numpy()] = summed["times"].to_numpy()
    return times


def _search(items):
    kind = pa.list_(
        pa.struct(
            [("item_id", pa.int64()), ("score", pa.float64())]
            + [("first_word", pa.int64()), ("last_word", pa.int64())]
        )
    )

    @F.arrow_udf(LEAKS)
    def search(numbered: pa.Array) -> pa.Array:
        return pa.array([items.value.find(n) for n in _numbers_in(numbered)], kind)

    # Else the planner may search each text once more to filter by the result.
    return search.asNondeterministic()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    columns: list[str] | None = None,
) -> DataFrame:
    """``columns`` of ``docs`` (all, if not given) with ``leaks``: the test items of which
    each document has a copy."""
    share = docs.sparkSession.sparkContext.broadcast
    names = [c for c in columns or docs.columns if c != "leaks"]
    found = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("doc"),
        F.col(f"`{text}`").alias("text"),
        F.array().cast(LEAKS).alias("leaks"),
    )
    for rows, more in _blocks(benchmark, item_id, item_text):
        items = TestItems(rows)
        shared = share(items)
        kept = ["doc", "leaks", *(["text"] if more else [])]
        numbers = _numbered(shared)(F.col("text")).alias("numbers")
        numbered = stored(found.select(*kept, numbers), "numbered-texts", compression="zstd")
        items.choose_seeds(_pair_counts(numbered, shared))
        leaks = F.concat("leaks", _search(share(items))(F.col("numbers")))
        found = numbered.withColumn("leaks", leaks)
    return found.select(*[F.col(f"doc.`{c}`").alias(c) for c in names], "leaks")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no test item."""
    columns = [F.col(f"doc.`{c}`").alias(c) for c in docs.columns]
    whole = docs.select(F.struct("*").alias("doc"), F.col("text").alias("leak_text"))
    found = find_leaks(whole, benchmark, text="leak_text", columns=["doc"])
    return found.where(F.size("leaks") == 0).select(*columns)


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that holds a test item, with the item and the alignment's score."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = find_leaks(docs, benchmark, columns=["doc_id"]).select("doc_id", F.explode("leaks").alias("leak"))
    return leaks.select("doc_id", "leak.item_id", "leak.score", "leak.last_word")
