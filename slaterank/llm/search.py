"""The documents that match each query best, by weighted terms.

A document's score for a query sums, over the query's distinct terms, the term's weight
(the rarer, the higher) times a share that grows with its occurrences and shrinks with the
document's length. All but the logarithm is whole numbers, so results do not depend on
the order of additions.

Documents are searched in ranges of bounded size, each by a K2-treap over the grid of
terms and documents: a quadtree whose empty cells are left out and whose nodes keep the
highest score below them. A query follows the rows of all its terms down the tree at once.
For a range of documents, the sum of those maxima is a bound on every score in it, so the
most promising ranges are halved first, and ranges whose bound is below the scores already
found are never looked into. What one range yields limits the search in the next.

Queries are handled in blocks of bounded size, each against all documents. Of the
documents, only occurrences of the block's terms are kept, with no text.

Terms are runs of letters, digits and all signs beyond ASCII; A to Z are lowered.

Defined cases: NULL and wordless texts match nothing and count as no document; a document
without an id is reported with NULL, before others of the same score; documents that share
an id are ranked each for itself; queries with one id are one query of all their terms,
and those without an id likewise; an empty table on either side gives no rows. Very long
texts cost time and memory in proportion to their length. Other columns are not read.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slaterank.session import scratch, stored

DEPTH = 50
BLOCK_CHARS = 20_000_000
RANGE_CELLS = 2_000_000
NULL_ID = -(1 << 63)
POSTINGS = "doc_id long, n long, terms array<int>, times array<int>"
HITS = "item int, doc_id long, score long"

# Lowers A to Z and turns the ASCII signs that separate terms into spaces.
_fold = bytes(
    byte | 32 if 65 <= byte <= 90 else byte if byte > 127 or chr(byte).isalnum() else 32
    for byte in range(256)
)


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_fold).split()


# Where a node's child stands among its children, by the node's mask and the quadrant; -1
# if there is none.
_place = np.array(
    [[(mask & (1 << q) - 1).bit_count() if mask >> q & 1 else -1 for q in range(4)] for mask in range(16)]
)


class Treap:
    """A K2-treap of ``values`` at (rows, columns), with the maximum below each node."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.height = max(int(max(rows.max(), columns.max())).bit_length(), 1)
        codes = np.zeros(len(rows), "i8")
        for bit in range(self.height):
            codes |= (rows >> bit & 1) << (2 * bit + 1) | (columns >> bit & 1) << (2 * bit)
        order = np.argsort(codes)
        codes, top = codes[order], values[order]
        # From the leaves up: maxima, masks and first children, each with an empty last node.
        self.tops, self.masks, self.firsts = [np.append(top, 0)], [], []
        for _ in range(self.height):
            quadrant, codes = codes & 3, codes >> 2
            first = np.flatnonzero(np.diff(codes, prepend=-1))
            self.masks.append(np.append(np.bitwise_or.reduceat(1 << quadrant, first), 0))
            self.firsts.append(np.append(first, 0))
            top = np.maximum.reduceat(top, first)
            self.tops.append(np.append(top, 0))
            codes = codes[first]

    def best(self, rows: np.ndarray, floor: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and sums over ``rows`` that may be among the ``depth`` highest.

        Sums below ``floor`` are left out.
        """
        columns, sums = np.empty(0, "i8"), np.empty(0, "i8")
        nodes = np.zeros((1, len(rows)), "i8")
        ties = count()
        # Highest bound, a number for ties, level above the leaves, ranges, their nodes and bounds.
        bound = self.tops[-1][nodes].sum(1)
        queue = [(-int(bound[0]), next(ties), self.height, np.zeros(1, "i8"), nodes, bound)]
        while queue and -queue[0][0] >= max(floor, 1):
            _, _, level, ranges, nodes, bound = heapq.heappop(queue)
            open_ = bound >= floor
            ranges, nodes = ranges[open_], nodes[open_]
            level -= 1
            masks, firsts = self.masks[level][nodes], self.firsts[level][nodes]
            halves = []
            for side in (0, 1):
                place = _place[masks, (rows >> level & 1) * 2 + side]
                halves.append(np.where(place < 0, len(self.tops[level]) - 1, firsts + place))
            nodes = np.concatenate(halves)
            ranges = np.concatenate([ranges * 2, ranges * 2 + 1])
            bound = self.tops[level][nodes].sum(1)
            open_ = np.flatnonzero(bound >= max(floor, 1))
            if not level:
                columns = np.concatenate([columns, ranges[open_]])
                sums = np.concatenate([sums, bound[open_]])
                if len(sums) >= depth:
                    floor = max(floor, int(np.partition(sums, -depth)[-depth]))
                    columns, sums = columns[sums >= floor], sums[sums >= floor]
                continue
            open_ = open_[np.argsort(-bound[open_])]
            # The best quarter goes first.
            near = max(len(open_) // 4, 32)
            for part in (open_[:near], open_[near:]):
                if len(part):
                    item = (level, ranges[part], nodes[part], bound[part])
                    heapq.heappush(queue, (-int(bound[part[0]]), next(ties), *item))
        return columns, sums


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For each document with terms: their number, and how often it has those asked for."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get, size = known.value.get, max(len(known.value), 1)
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            found, lengths = [], []
            for text in batch["text"]:
                terms = terms_of(text.as_py())
                lengths.append(len(terms))
                found.append(np.array([get(term, -1) for term in terms], "i8"))
            at = np.repeat(np.arange(len(lengths)), lengths)
            numbers = np.concatenate(found)
            held = numbers >= 0
            cells, times = np.unique(at[held] * size + numbers[held], return_counts=True)
            ends = pa.array(np.searchsorted(cells // size, np.arange(len(lengths) + 1)), pa.int32())
            columns = [
                batch["doc_id"],
                pa.array(lengths, pa.int64()),
                pa.ListArray.from_arrays(ends, pa.array(cells % size, pa.int32())),
                pa.ListArray.from_arrays(ends, pa.array(times, pa.int32())),
            ]
            rows = pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "times"])
            yield rows.filter(pa.array(np.array(lengths) > 0))

    return docs.mapInArrow(read, POSTINGS)


def _search(postings: DataFrame, items: list[np.ndarray], weights: np.ndarray, docs: int, terms: int, depth: int) -> DataFrame:
    """The ``depth`` best documents of each task for each item."""
    shared = postings.sparkSession.sparkContext.broadcast((items, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        best = [(np.empty(0, "i8"), np.empty(0, "i8")) for _ in items]

        def look(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            lists = table["terms"].chunk(0)
            rows = lists.flatten().to_numpy().astype("i8")
            if not len(rows):
                return
            ids = table["doc_id"].fill_null(NULL_ID).to_numpy()
            times = table["times"].chunk(0).flatten().to_numpy().astype("i8")
            at = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
            length = 50 + 50 * table["n"].to_numpy() * docs // terms
            values = weights[rows] * (1_000_000_000 * times // (1000 * times + 20 * length[at]))
            treap = Treap(rows, at, values)
            for i, asked in enumerate(items):
                old_ids, old = best[i]
                floor = int(old[-1]) if len(old) == depth else 0
                columns, sums = treap.best(asked, floor, depth)
                found, sums = np.append(old_ids, ids[columns]), np.append(old, sums)
                order = np.lexsort((found, -sums))[:depth]
                best[i] = found[order], sums[order]

        held, cells = [], 0
        for batch in batches:
            held.append(batch)
            cells += len(batch["terms"].flatten())
            if cells > RANGE_CELLS:
                look(held)
                held, cells = [], 0
        if held:
            look(held)
        for i, (ids, sums) in enumerate(best):
            columns = [np.full(len(ids), i, "i4"), pa.array(ids, mask=ids == NULL_ID), sums]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "doc_id", "score"])

    return postings.mapInArrow(search, HITS)


def best_documents(docs: DataFrame, queries: DataFrame, depth: int = DEPTH) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``depth`` best of ``docs`` for each query.

    ``docs`` has doc_id and text, ``queries`` item_id and text. Documents of equal score come
    in the order of their ids; those that share no term with a query are no match.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    asked = queries.select(F.col("item_id").cast("long"), "text").na.drop(subset="text")
    blocks = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        by_item: dict[int | None, set[bytes]] = {}
        for row in asked.where(F.pmod(F.hash("item_id"), F.lit(blocks)) == block).collect():
            by_item.setdefault(row.item_id, set()).update(terms_of(row.text))
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*by_item.values())))}
        if not vocabulary:
            continue
        items = [np.array(sorted(map(vocabulary.get, terms)), "i8") for terms in by_item.values()]
        with scratch(spark) as keep:
            postings = keep(_postings(docs, vocabulary), "postings")
            total, terms = postings.agg(F.count("*"), F.sum("n")).first()
            if not total:
                break
            held = np.zeros(len(vocabulary), "i8")
            for term, n in postings.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
                held[term] = n
            weights = [math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in held.tolist()]
            hits = _search(postings, items, np.array(weights), total, terms, depth)
            order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
            hits = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= depth)
            names = spark.createDataFrame(list(enumerate(by_item)), "item int, item_id long")
            hits = hits.join(names, "item").select("item_id", "rank", "doc_id", "score")
            found = found.union(stored(hits, "best-documents"))
    return found


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each test item the 50 documents that match it best."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return best_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
