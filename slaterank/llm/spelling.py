"""Spelling variants: words one letter apart, grouped under their most common form.

Two words are near if one letter inserted, deleted or replaced turns one into the other.
They are found by composing finite-state machines: the smallest acceptor of the words, a
transducer that makes exactly one edit, and the acceptor again. What the composition
accepts are the near pairs.

The composition runs in parts. Before or after an edit half of the shorter word is intact,
so each part starts from one state of the acceptor, that of an intact beginning or end,
and holds the words that share it. Parts of more than ``MOST_WORDS`` words are split by
half of what is still open, down to one letter, which bounds them for every vocabulary.

Defined cases: a NULL text has no words; words of other scripts end at the first letter
beyond Latin-1; repeated rows count again; an empty table gives no rows. Very long texts
cost time in proportion to their length. Columns other than the text are not read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slaterank.session import scratch, stored

MIN_LETTERS = 6
MIN_TIMES = 5
TIMES_AS_COMMON = 5
MOST_WORDS = 20_000
COUNTED_AT_ONCE = 300_000
PART = ["short", "front", "back", "before", "after"]

# Lowers A to Z, keeps the other letters of Latin-1 and turns the rest into spaces.
_fold = bytes(
    byte | 32 if 65 <= byte <= 90 else byte if 97 <= byte <= 122 or byte >= 192 else 32
    for byte in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Runs of Latin letters, A to Z lowered, in Latin-1."""
    return (text or "").encode("latin-1", "replace").translate(_fold).split()


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) over all texts."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            words = pa.array([word.decode("latin-1") for word in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(words_of(value.as_py()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield rows()
                    counts.clear()
        yield rows()

    counted = docs.select(text).mapInArrow(add_up, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


class Acceptors:
    """Smallest acyclic acceptors: states with the same words ahead are one."""

    def __init__(self):
        self.numbers: dict[tuple, int] = {}
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.common: dict[tuple[int, int], list[str]] = {}

    def accept(self, words: list[str]) -> int:
        """The start state of an acceptor of ``words``."""
        ahead: dict[str, list[str]] = {}
        for word in words:
            if word:
                ahead.setdefault(word[0], []).append(word[1:])
        arcs = {letter: self.accept(rest) for letter, rest in sorted(ahead.items())}
        key = ("" in words, *arcs.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(key[0])
        return self.numbers[key]

    def both(self, p: int, q: int) -> list[str]:
        """What is accepted from both states: the way on after the edit."""
        found = self.common.get((p, q))
        if found is None:
            found = [""] if self.final[p] and self.final[q] else []
            after = self.arcs[q]
            for letter, state in self.arcs[p].items():
                if letter in after:
                    found += [letter + rest for rest in self.both(state, after[letter])]
            self.common[p, q] = found
        return found

    def replaced(self, p: int) -> Iterator[tuple[str, str]]:
        """Pairs accepted from one state that differ by a replaced letter."""
        for (a, left), (b, right) in combinations(self.arcs[p].items(), 2):
            yield from ((a + rest, b + rest) for rest in self.both(left, right))
        for letter, state in self.arcs[p].items():
            yield from ((letter + x, letter + y) for x, y in self.replaced(state))

    def inserted(self, p: int, q: int) -> Iterator[tuple[str, str]]:
        """Pairs of a word from ``p`` and one from ``q`` with one letter more."""
        after = self.arcs[q]
        for letter, state in after.items():
            yield from ((rest, letter + rest) for rest in self.both(p, state))
        for letter, state in self.arcs[p].items():
            if letter in after:
                yield from ((letter + x, letter + y) for x, y in self.inserted(state, after[letter]))


def one_edit_apart(short: list[str], long: list[str]) -> set[tuple[str, str]]:
    """Near pairs of ``short``, words of one length, and of those with ``long``, one longer."""
    machines = Acceptors()
    start, other = machines.accept(short), machines.accept(long)
    return {*machines.replaced(start), *machines.inserted(start, other)}


PAIRS = T.ArrayType(T.StructType().add("a", "string").add("b", "string"))


@F.arrow_udf(PAIRS)
def _compose(shorts: pa.Array, longs: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("a", pa.string()), ("b", pa.string())]))
    rows = zip(shorts.to_pylist(), longs.to_pylist())
    return pa.array([[{"a": a, "b": b} for a, b in one_edit_apart(*row)] for row in rows], kind)


def _halved(parts: DataFrame) -> DataFrame:
    """Each row twice: with the first, and the last, half of its open letters intact."""
    open_ = F.col("short") - F.col("front") - F.col("back")
    half = F.floor(open_ / 2).cast("int")
    ways = F.array(
        F.struct((F.col("front") + half).alias("front"), F.col("back").alias("back")),
        F.struct(F.col("front").alias("front"), (F.col("back") + open_ - half).alias("back")),
    )
    rows = parts.select("word", "short", F.explode(ways).alias("way")).select("word", "short", "way.*")
    return rows.withColumns(
        {
            "before": F.expr("left(word, front)"),
            "after": F.expr("right(word, back)"),
        }
    )


def near_pairs(words: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """(word, near): each two of the distinct ``words`` that are one edit apart, both ways."""
    with scratch(words.sparkSession) as keep:
        # A word is the shorter of a pair, or the longer.
        size = F.length("word")
        roles = words.select("word", F.explode(F.array(size, size - 1)).alias("short"))
        roles = roles.select("*", F.lit(0).alias("front"), F.lit(0).alias("back"))
        parts, step = keep(_halved(roles), "parts"), 0
        while True:
            splits = F.col("short") - F.col("front") - F.col("back") > 1
            large = parts.where(splits).groupBy(PART).count().where(F.col("count") > most_words)
            large = keep(large.drop("count"), f"large-{step}")
            if large.isEmpty():
                break
            step += 1
            rest = parts.join(large, PART, "left_anti")
            parts = keep(rest.unionByName(_halved(parts.join(large, PART, "left_semi"))), f"parts-{step}")
        inner = F.expr("substring(word, front + 1, length(word) - front - back)")
        is_short = F.length("word") == F.col("short")
        groups = parts.groupBy(PART).agg(
            F.collect_list(F.when(is_short, inner)).alias("shorts"),
            F.collect_list(F.when(~is_short, inner)).alias("longs"),
        )
        groups = groups.where((F.size("shorts") > 0) & (F.size("shorts") + F.size("longs") > 1))
        found = groups.select("before", "after", F.explode(_compose("shorts", "longs")).alias("pair"))
        whole = [F.concat("before", f"pair.{side}", "after") for side in "ab"]
        ways = F.array(
            F.struct(whole[0].alias("word"), whole[1].alias("near")),
            F.struct(whole[1].alias("word"), whole[0].alias("near")),
        )
        return stored(found.select(F.explode(ways).alias("way")).select("way.*").distinct(), "near-words")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of each word lead to. Each pass doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(roots.join(further, "root", "left"), "roots")
        if ahead.where("next is not null").isEmpty():
            return roots
        roots = ahead.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each common enough word with its usual form and the form where those end.

    Words have at least ``MIN_LETTERS`` letters and occur ``MIN_TIMES`` times. ``form`` is
    the most frequent near word if it is ``TIMES_AS_COMMON`` times as frequent, else NULL.
    """
    counts = word_counts(docs, text)
    counts = counts.where((F.length("word") >= MIN_LETTERS) & (F.col("n") >= MIN_TIMES))
    words = stored(counts, "word-counts")
    near = near_pairs(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    )
    joined = words.join(best, "word", "left").select(
        "word", "n", "n_near", F.col("best.near").alias("form"), (-F.col("best.minus_n")).alias("form_n")
    )
    usual = F.col("form_n") >= TIMES_AS_COMMON * F.col("n")
    table = stored(
        joined.select(
            "word",
            F.when(usual, F.col("form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("form_n")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(table.where("form is not null"))
    return table.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
