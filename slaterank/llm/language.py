"""Language identification from averaged subword embeddings.

A text's subwords are the runs of two to four characters within its words, word edges
included. They are hashed into buckets, each with a short embedding. The average of a
text's embeddings goes through a linear softmax over the languages. Both layers are
trained together by stochastic gradient descent in numpy, on a bounded sample of
labelled texts (``PER_LANGUAGE``). A fifth of the sample is kept out of training and
calibrates the scores: one temperature for all, and the score below which predictions
are rejected because too few of them are right.

Defined cases: a text that is NULL or has no letter is ``und`` with score 0; so is every
text if nothing is labelled; ties go to the language that comes first by name; repeated
rows are predicted alike; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 13
WIDTH = 16
PER_LANGUAGE = 500
EPOCHS = 12
PRECISION = 0.98
PIECE = 1 << 20
PREDICTION = "struct<lang: string, score: double, accepted: boolean>"

_between = re.compile(r"[\W\d_]+")


def subword_counts(text: str | None) -> np.ndarray | None:
    """How many subwords of ``text`` fall in each bucket; None without letters."""
    letters = _between.sub(" ", (text or "").lower()).strip()
    # Signs such as ½ are neither digits here nor letters.
    if not any(map(str.isalpha, letters)):
        return None
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le"), "<u4")
    counts = np.zeros(BUCKETS, "i8")
    for at in range(0, len(codes), PIECE):
        part = codes[at : at + PIECE + 3]
        value, inside = part, np.ones(len(part), bool)
        for n in range(2, 5):
            value = value[:-1] * np.uint32(0x01000193) ^ part[n - 1 :]
            # The last of these windows that start in the next piece are counted there.
            found = (value * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)
            inside = inside[:-1] & (part[n - 2 : -1] != 32) if n > 2 else inside[:-1]
            counts += np.bincount(found[:PIECE][inside[:PIECE]], minlength=BUCKETS)
    return counts


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # one row per bucket: embedding times softmax layer
    bias: np.ndarray
    temperature: float
    least_score: float

    def logits(self, counts: np.ndarray) -> np.ndarray:
        return counts @ self.weights / np.maximum(counts.sum(1, keepdims=True), 1) + self.bias

    def scores(self, counts: np.ndarray) -> np.ndarray:
        return _softmax(self.logits(counts) / self.temperature)


def train(counts: np.ndarray, labels: list[str], seed: int = 7) -> LanguageModel:
    """Fit a model to rows of subword counts."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    truth = np.searchsorted(languages, labels)
    order = rng.permutation(len(truth))
    held, fitted = order[::5], np.setdiff1d(order, order[::5])
    held, fitted = (held, fitted) if len(fitted) else (order, order)
    shares = (counts / counts.sum(1, keepdims=True)).astype("f4")
    embedding = rng.normal(0, 0.5, (BUCKETS, WIDTH)).astype("f4")
    output = np.zeros((WIDTH, len(languages)), "f4")
    bias = np.zeros(len(languages), "f4")
    for epoch in range(EPOCHS):
        rate = 20.0 * (1 - epoch / EPOCHS)
        for batch in np.array_split(rng.permutation(fitted), max(1, len(fitted) // 32)):
            x = shares[batch]
            hidden = x @ embedding
            error = _softmax(hidden @ output + bias)
            error[np.arange(len(batch)), truth[batch]] -= 1
            error /= len(batch)
            back = error @ output.T
            output -= rate * (hidden.T @ error)
            bias -= 0.1 * error.sum(0)
            embedding -= rate * 10 * (x.T @ back)
    model = LanguageModel(languages, embedding @ output, bias, 1.0, 0.0)
    _calibrate(model, counts[held], truth[held])
    return model


def _calibrate(model: LanguageModel, counts: np.ndarray, truth: np.ndarray) -> None:
    """Choose the temperature of least loss and the score that ensures ``PRECISION``."""
    logits, rows = model.logits(counts), np.arange(len(truth))
    loss = {
        t: -np.log(_softmax(logits / t)[rows, truth] + 1e-12).mean()
        for t in np.geomspace(0.05, 20, 60)
    }
    model.temperature = float(min(loss, key=loss.get))
    scores = model.scores(counts)
    best = np.sort(scores.max(1))[::-1]
    right = (scores.argmax(1) == truth)[np.argsort(-scores.max(1), kind="stable")]
    enough = np.flatnonzero(np.cumsum(right) / (rows + 1) >= PRECISION)
    model.least_score = float(best[enough[-1]]) if len(enough) else 1.0


def fit_languages(
    labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = PER_LANGUAGE
) -> LanguageModel | None:
    """Train on about ``per_language`` random texts of each language.

    Only the sample's subword counts, of fixed size each, come to the driver.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.rand(11).alias("draw")
    )
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(
        *[F.lit(x) for k, n in sizes.items() for x in (k, per_language / n)]
    )[F.col("lang")]

    @F.arrow_udf("binary")
    def count(texts: pa.Array) -> pa.Array:
        found = [subword_counts(t.as_py()) for t in texts]
        return pa.array([f if f is None else f.astype("<u4").tobytes() for f in found], pa.binary())

    sample = rows.where(F.col("draw") < share).select("lang", count(F.col("text")).alias("counts"))
    found = [(r["lang"], np.frombuffer(r["counts"], "<u4")) for r in sample.collect() if r["counts"]]
    if not found:
        return None
    return train(np.stack([c for _, c in found]), [k for k, _ in found])


def predict_language(spark: SparkSession, model: LanguageModel | None, text: Column) -> Column:
    """``lang``, ``score`` and whether the score is high enough to be ``accepted``."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        model, rows = shared.value, []
        for t in texts:
            counts = subword_counts(t.as_py()) if model else None
            if counts is None:
                rows.append((UNKNOWN, 0.0, False))
                continue
            scores = model.scores(counts[None, :])[0]
            best = float(scores.max())
            rows.append((model.languages[int(scores.argmax())], best, best >= model.least_score))
        names, kinds = ["lang", "score", "accepted"], [pa.string(), pa.float64(), pa.bool_()]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [
            pa.array([], k) for k in kinds
        ]
        return pa.StructArray.from_arrays(columns, names)

    return predict(text)


def predict_documents(docs: DataFrame) -> DataFrame:
    """The language of each document, learned from two thirds of those with a ``lang``."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return docs.select(
        "doc_id",
        held_out.alias("held_out"),
        predict_language(docs.sparkSession, model, F.col("text")).alias("found"),
    ).select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.accepted",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document of a folder."""
    return predict_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
