"""Quality rules for documents and for the hosts they come from.

Each document is measured against plain rules on its text. The share of failing
documents is then summed per host and shrunk towards the rate that is usual among
hosts, so that a host with few documents is not judged by chance. A document stays
if it passes the rules itself and its host is not one where most documents fail.

Defined cases: a NULL text has no words and fails; a NULL host is no host, so only
the document's own rules count; repeated rows count each time; an empty table gives
an empty result. Input columns named like an output column are replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slaterank.llm.text import SEPARATORS, let, word_count, words
from slaterank.session import stored

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_FAILURE = 0.5
PLACE_BITS = 24


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _covered(at: Column) -> Column:
    """How many words the windows that start ``at`` cover together."""
    places = F.transform(at, lambda i: F.array(i, i + 1, i + 2))
    return F.size(F.array_distinct(F.flatten(places))).cast("long")


def repeated_words(text: Column) -> Column:
    """Words inside a window of three words that occurs twice or more in ``text``.

    A window is sorted as one number, its hash above its place, so equal windows
    become neighbours cheaply. Where neighbours with one hash have different words,
    or a text has more words than places fit, the words themselves are sorted.
    """
    low = (1 << PLACE_BITS) - 1

    def window(w: Column, i: Column) -> Column:
        return F.struct(w[i], w[i + 1], w[i + 2])

    def place(key: Column) -> Column:
        return key.bitwiseAND(low).cast("int")

    def twins(s: Column, same: Callable[[Column, Column], Column]) -> Column:
        def twin(x: Column, j: Column) -> Column:
            before = F.when(j > 0, same(x, F.get(s, j - 1)))
            return F.coalesce(before, F.lit(False)) | F.coalesce(
                same(x, F.get(s, j + 1)), F.lit(False)
            )

        return F.filter(s, twin)

    def same_hash(x: Column, y: Column) -> Column:
        return F.shiftrightunsigned(x.bitwiseXOR(y), PLACE_BITS) == 0

    def by_words(w: Column) -> Column:
        full = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.struct(window(w, i).alias("words"), i.alias("at")),
        )
        found = let(F.sort_array(full), lambda s: twins(s, lambda x, y: x["words"] == y["words"]))
        return _covered(found["at"])

    def by_hash(w: Column) -> Column:
        keys = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2]).bitwiseAND(~low).bitwiseOR(i),
        )

        def count(t: Column) -> Column:
            def clash(x: Column, j: Column) -> Column:
                y = F.get(t, j - 1)
                return (j > 0) & same_hash(x, y) & (window(w, place(x)) != window(w, place(y)))

            clashes = F.size(F.filter(t, clash)) > 0
            return F.when(clashes, by_words(w)).otherwise(_covered(F.transform(t, place)))

        return let(let(F.sort_array(keys), lambda s: twins(s, same_hash)), count)

    def count(w: Column) -> Column:
        return (
            F.when(F.size(w) < 4, F.lit(0).cast("long"))
            .when(F.size(w) > low, by_words(w))
            .otherwise(by_hash(w))
        )

    return let(words(text), count)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SEPARATORS)) != ""
    )
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the figures of the rules and whether the document fails them."""
    body = F.coalesce(F.col(f"doc.`{text}`"), F.lit(""))
    figures = {
        "n_words": word_count(body),
        "word_chars": F.length(_without(body, SEPARATORS)).cast("long"),
        "n_symbols": (F.length(body) - F.length(_without(body, SYMBOLS))).cast("long"),
        "n_dup_lines": repeated_lines(body),
        "n_repeat_words": repeated_words(body),
    }
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    kept = [c for c in docs.columns if c not in (*figures, "base_failed")]
    return (
        docs.select(F.struct("*").alias("doc"))
        .select(
            *[F.col(f"doc.`{c}`").alias(c) for c in kept],
            *[c.alias(name) for name, c in figures.items()],
        )
        .withColumn("base_failed", failed)
    )


def host_verdicts(measured: DataFrame, host: str) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and verdict.

    The prior is the beta distribution whose mean and variance are those of the
    hosts' failure rates, less the variance that chance alone explains.
    """
    hosts = stored(
        measured.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(
            F.count("*").alias("host_docs"),
            F.sum(F.col("base_failed").cast("long")).alias("host_failures"),
        ),
        "host-failures",
    )
    rate = F.col("host_failures") / F.col("host_docs")
    mean, spread, inverse = hosts.agg(
        F.sum("host_failures") / F.sum("host_docs"), F.var_pop(rate), F.avg(1 / F.col("host_docs"))
    ).first() or (None, None, None)
    mean = mean or 0.0
    chance = mean * (1 - mean)
    between = max((spread or 0.0) - chance * (inverse or 0.0), 1e-6)
    strength = min(max(chance / between - 1, 1.0), 1e4)
    shrunk = (F.col("host_failures") + mean * strength) / (F.col("host_docs") + strength)
    return hosts.withColumn("host_rate", shrunk).withColumn(
        "host_rejected", F.col("host_rate") > MAX_HOST_FAILURE
    )


def judge(measured: DataFrame, host: str = "source") -> DataFrame:
    """``measured`` with ``host_rate`` and the verdict ``kept``."""
    verdicts = host_verdicts(measured, host).select(
        F.col("host").alias("verdict_host"), F.struct("host_rate", "host_rejected").alias("verdict")
    )
    columns = [c for c in measured.columns if c not in ("host_rate", "kept")]
    rejected = F.coalesce(F.col("verdict.host_rejected"), F.lit(False))
    return measured.join(verdicts, F.col(host) == F.col("verdict_host"), "left").select(
        *columns,
        F.col("verdict.host_rate").alias("host_rate"),
        (~F.col("base_failed") & ~rejected).alias("kept"),
    )


def keep_good(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, with their own columns only; each text is measured once."""
    rows = docs.select(F.struct("*").alias("input"), F.col(f"`{host}`").alias("host"), "text")
    measured = stored(measure(rows).drop("text"), "measured", compression="zstd")
    columns = [F.col(f"input.`{c}`").alias(c) for c in docs.columns]
    return judge(measured, "host").where("kept").select(*columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule figures and verdict of each document, with its source as the host."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    measured = measure(docs.select("doc_id", "source", "text")).drop("text")
    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge(stored(measured, "measured")).select(
        "doc_id", *figures, "base_failed", "kept", "source", "host_rate"
    )
