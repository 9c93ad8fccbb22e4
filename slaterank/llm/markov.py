"""A hidden Markov language model over words.

Latent states emit word classes, and a class emits its words by their frequency in the
training texts. A word's class is a hash of its ending (of the whole word if short), so
words never seen still tell something, and the tables of the model have a fixed size
while the word counts grow with the corpus.

The texts are encoded once into chunks of about a million words. A chunk numbers its own
words, so only its list of distinct words takes part in counting and in looking up the
corpus counts, not every word of every text. Each round of Baum-Welch sums the expected
counts of all training texts, until a round gains less than ``SETTLED`` in log likelihood
a word; so the order of the table has no part in the model. For training, texts are cut
into runs of ``RUN`` words. Scoring is exact: a scaled forward recursion over each whole text.

Defined cases: a NULL or empty text is the end sign alone; without training texts all
counts are 0; a NULL id counts as training; repeated rows count and appear each time; an
empty table gives an empty result.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slaterank.session import stored

STATES = 8
CLASSES = 4096
SETTLED = 1e-4
CHUNK_WORDS = 1_000_000
RUN = 256
TOGETHER = 1024
END = b" "
# A chunk takes some megabytes. Parquet writes and loads a row group at a time and would
# gather a hundred chunks for one.
FEW_ROWS = {"parquet.block.row.count.limit": "2"}
CHUNKS = (
    "chunk string, doc_ids array<long>, held_out array<boolean>, ends array<long>, "
    "numbers binary, words array<binary>, seen array<long>, classes array<int>"
)


class _Numbers(dict):
    """Numbers words in order of first sight."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def word_class(word: bytes) -> int:
    """The class of a word; the end sign has one of its own."""
    if word == END:
        return CLASSES
    return zlib.crc32(word if len(word) <= 4 else b"-" + word[-3:]) % CLASSES


def _chunk(rows: list[tuple], numbers: list[np.ndarray], known: _Numbers) -> pa.RecordBatch:
    ids, held, lengths = [r[0] for r in rows], [r[1] for r in rows], [len(n) for n in numbers]
    flat = np.concatenate(numbers).astype("<u4")
    trained = flat[np.repeat(~np.array(held, bool), lengths)]
    words = list(known)
    columns = [
        (uuid.uuid4().hex, pa.string()),
        (ids, pa.list_(pa.int64())),
        (held, pa.list_(pa.bool_())),
        (np.cumsum(lengths), pa.list_(pa.int64())),
        (flat.tobytes(), pa.binary()),
        (words, pa.list_(pa.binary())),
        (np.bincount(trained, minlength=len(words)), pa.list_(pa.int64())),
        ([word_class(w) for w in words], pa.list_(pa.int32())),
    ]
    names = [c.split()[0] for c in CHUNKS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in columns], names)


def encode(docs: DataFrame, doc_id: str, text: str, held_out: Column) -> DataFrame:
    """Chunks of ``docs``, stored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, numbers, known, size = [], [], _Numbers(), 0
        for batch in batches:
            for row in zip(*(batch[c] for c in ("id", "held", "text"))):
                doc, held, raw = (v.as_py() for v in row)
                words = (raw or b"").lower().split()
                words.append(END)
                rows.append((doc, held))
                numbers.append(np.fromiter(map(known.__getitem__, words), "u4", len(words)))
                size += len(words)
                if size >= CHUNK_WORDS:
                    yield _chunk(rows, numbers, known)
                    rows, numbers, known, size = [], [], _Numbers(), 0
        if rows:
            yield _chunk(rows, numbers, known)

    columns = [
        F.col(doc_id).cast("long").alias("id"),
        held_out.alias("held"),
        F.col(text).cast("binary").alias("text"),
    ]
    chunks = docs.select(*columns).mapInArrow(run, CHUNKS)
    return stored(chunks, "word-chunks", compression="zstd", **FEW_ROWS)


@dataclass
class MarkovModel:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # one row per class

    @classmethod
    def random(cls, seed: int = 5) -> MarkovModel:
        """States that tend to last and differ a little."""
        rng = np.random.default_rng(seed)
        emit = rng.uniform(0.5, 1.5, (CLASSES + 1, STATES))
        move = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
        return cls(np.full(STATES, 1 / STATES), move, emit / emit.sum(0))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> MarkovModel:
        """Rows of ``counts``: classes, then moves from each state, then starts.

        Each state's classes are smoothed towards those of all states together.
        """
        emit, move, start = counts[: CLASSES + 1], counts[CLASSES + 1 : -1], counts[-1]
        common = (emit.sum(1, keepdims=True) + 0.1) / (emit.sum() + 0.1 * len(emit))
        emit, move, start = emit + 50 * common, move + 0.1, start + 0.1
        return cls(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))


def _in_step(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of all words by step, the longest text first; texts in that order; how
    many texts reach each step."""
    order = np.argsort(-lengths, kind="stable")
    starts = starts[order]
    active = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
    places = [starts[:n] + t for t, n in enumerate(active.tolist())]
    return np.concatenate(places), order, active


def _emissions(emit: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """How likely each state, a row, emits each of ``classes``."""
    # All classes are valid; "clip" only spares a copy of the result.
    return np.ascontiguousarray(emit.T).take(classes, 1, mode="clip")


def expected_counts(
    model: MarkovModel, classes: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, float]:
    """Baum-Welch counts of texts of ``classes``, laid out as ``from_counts`` takes them,
    and the log likelihood of the texts."""
    counts, likelihood = np.zeros((CLASSES + 1 + STATES + 1, STATES)), 0.0
    if not len(classes):
        return counts, likelihood
    begins = np.concatenate([[0], ends[:-1]])
    runs = -(-(ends - begins) // RUN)
    within = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    starts = np.repeat(begins, runs) + within * RUN
    lengths = np.minimum(RUN, np.repeat(ends, runs) - starts)
    # Runs of like length go together, few enough for a processor's cache.
    order = np.argsort(-lengths, kind="stable")
    for some in np.split(order, range(TOGETHER, len(order), TOGETHER)):
        places, _, active = _in_step(starts[some], lengths[some])
        likelihood += _add_counts(counts, model, classes[places], active.tolist())
    return counts, likelihood


def _add_counts(
    counts: np.ndarray, model: MarkovModel, seen: np.ndarray, active: list[int]
) -> float:
    """Add what runs of classes, laid out by step, give to ``counts``; their log likelihood.

    Arrays have a row for each state, so that numpy works along the words.
    """
    seen = seen.astype(np.intp, copy=False)
    move, emit = model.move.astype("f4"), _emissions(model.emit.astype("f4"), seen)
    forward, scale = np.empty_like(emit), np.empty(len(seen), "f4")
    bounds, moved = [0, *np.cumsum(active).tolist()], np.zeros((STATES, STATES))
    for t, n in enumerate(active):
        here = slice(bounds[t], bounds[t] + n)
        earlier = slice(bounds[t - 1], bounds[t - 1] + n)
        now = move.T @ forward[:, earlier] if t else model.start.astype("f4")[:, None]
        now = now * emit[:, here]
        now.sum(0, out=scale[here])
        np.divide(now, scale[here], out=forward[:, here])
    backward = np.ones_like(forward)
    emit /= scale
    for t in range(len(active) - 1, 0, -1):
        here = slice(bounds[t], bounds[t] + active[t])
        earlier = slice(bounds[t - 1], bounds[t - 1] + active[t])
        emit[:, here] *= backward[:, here]
        np.matmul(move, emit[:, here], out=backward[:, earlier])
        moved += forward[:, earlier] @ emit[:, here].T
    counts[CLASSES + 1 : -1] += moved * model.move
    forward *= backward
    counts[-1] += forward[:, : active[0]].sum(1)
    for s in range(STATES):
        counts[: CLASSES + 1, s] += np.bincount(seen, forward[s], CLASSES + 1)
    return float(np.log(scale).sum(dtype="f8"))


def log_likelihood(model: MarkovModel, classes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The natural log probability of each text's classes."""
    starts = np.concatenate([[0], ends[:-1]])
    places, order, active = _in_step(starts, ends - starts)
    emit, total = _emissions(model.emit, classes[places]), np.zeros(len(ends))
    at, state = 0, np.tile(model.start[:, None], len(ends))
    for t, n in enumerate(active.tolist()):
        state = (model.move.T @ state[:, :n] if t else state) * emit[:, at : at + n]
        scale = state.sum(0)
        state /= scale
        total[:n] += np.log(scale)
        at += n
    found = np.empty(len(ends))
    found[order] = total
    return found


def _training_part(row: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Classes and ends of the texts of a chunk that are not held out."""
    ends, held, classes = (
        row[c][0].values.to_numpy(zero_copy_only=False) for c in ("ends", "held_out", "classes")
    )
    lengths = np.diff(ends, prepend=0)
    classes = classes[np.frombuffer(row["numbers"][0].as_py(), "<u4")]
    return classes[np.repeat(~held, lengths)], np.cumsum(lengths[~held])


def train(chunks: DataFrame) -> MarkovModel:
    """Fit the model to the texts of ``chunks`` that are not held out."""
    needed = chunks.select("held_out", "ends", "numbers", "classes")
    model, before, gain = MarkovModel.random(), -np.inf, np.inf
    while gain >= SETTLED:
        counts, likelihood = _sum_counts(needed, model)
        model = MarkovModel.from_counts(counts)
        gain = (likelihood - before) / max(1, counts[: CLASSES + 1].sum())
        before = likelihood
    return model


def _sum_counts(chunks: DataFrame, model: MarkovModel) -> tuple[np.ndarray, float]:
    """What ``expected_counts`` gives for all training texts; the likelihood travels as a row."""
    shared = chunks.sparkSession.sparkContext.broadcast(model)
    states = [f"s{i}" for i in range(STATES)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES + 3 + STATES, STATES))
        for batch in batches:
            for i in range(batch.num_rows):
                part = _training_part(batch.slice(i, 1))
                counts, likelihood = expected_counts(shared.value, *part)
                total[:-1] += counts
                total[-1, 0] += likelihood
        rows = np.arange(len(total), dtype="i4")
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (rows, *total.T)], ["row", *states])

    parts = chunks.mapInArrow(count, ", ".join(["row int", *[f"{s} double" for s in states]]))
    summed = parts.groupBy("row").agg(*[F.sum(s).alias(s) for s in states]).toArrow()
    total = np.zeros((CLASSES + 3 + STATES, STATES))
    if summed.num_rows:
        total[summed["row"].to_numpy()] = np.stack([summed[s].to_numpy() for s in states], 1)
    return total[:-1], float(total[-1, 0])


def score(chunks: DataFrame, model: MarkovModel) -> DataFrame:
    """One row per text: its words, its score and the score by word frequency alone."""
    listed = chunks.select(
        "chunk", F.posexplode(F.arrays_zip("words", "seen", "classes")).alias("at", "word")
    ).select("chunk", "at", F.col("word.words").alias("word"), "word.seen", "word.classes")
    counts = stored(
        listed.where("seen > 0")
        .groupBy("word")
        .agg(F.sum("seen").alias("count"), F.first("classes").alias("class")),
        "word-counts",
    )
    by_class = counts.groupBy("class").agg(F.sum("count").alias("n"), F.count("*").alias("v"))
    sizes = np.zeros((CLASSES + 1, 2), "i8")
    for row in by_class.collect():
        sizes[row["class"]] = row["n"], row["v"]
    total, distinct = sizes.sum(0).tolist()
    shared = chunks.sparkSession.sparkContext.broadcast((model, sizes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, sizes = shared.value
        room = sizes[:, 0] + 0.5 * (sizes[:, 1] + 1)
        for row in (b.slice(i, 1) for b in batches for i in range(b.num_rows)):
            numbers = np.frombuffer(row["numbers"][0].as_py(), "<u4")
            ends, classes, places, counts = (
                row[c][0].values.to_numpy() for c in ("ends", "classes", "places", "counts")
            )
            count = np.zeros(len(classes))
            count[places] = counts
            base = np.log10((count + 0.5) / (total + 0.5 * (distinct + 1)))
            within = np.log10((count + 0.5) / room[classes])
            starts = np.concatenate([[0], ends[:-1]])
            sums = [np.add.reduceat(x[numbers], starts) for x in (base, within)]
            hidden = log_likelihood(model, classes[numbers], ends) / np.log(10)
            columns = [
                row["doc_ids"][0].values,
                row["held_out"][0].values,
                pa.array(ends - starts),
                pa.array(np.add.reduceat((count > 0)[numbers].astype("i8"), starts)),
                pa.array(np.full(len(ends), total)),
                pa.array(sums[0]),
                pa.array(hidden + sums[1]),
            ]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SCORES.split(", ")])

    found = (
        listed.select("chunk", "at", "word")
        .join(counts.select("word", "count"), "word")
        .groupBy("chunk")
        .agg(F.collect_list("at").alias("places"), F.collect_list("count").alias("counts"))
    )
    needed = chunks.select("chunk", "doc_ids", "held_out", "ends", "numbers", "classes")
    empty = F.array().cast("array<long>")
    return (
        needed.join(found, "chunk", "left")
        .withColumns({c: F.coalesce(c, empty) for c in ("places", "counts")})
        .mapInArrow(run, SCORES)
    )


SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of each document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    chunks = encode(docs, "doc_id", "text", held_out)
    return score(chunks, train(chunks))
