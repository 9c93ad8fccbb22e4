"""Encoded texts are stored, loaded and trained on few at a time."""

import tracemalloc

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from slaterank.llm import markov


def test_row_groups_hold_few_chunks(spark):
    text = F.repeat(F.lit("a "), markov.CHUNK_WORDS)
    docs = spark.range(0, 3, 1, 1).select(F.col("id").alias("doc_id"), text.alias("text"))
    chunks = markov.encode(docs, "doc_id", "text", F.lit(False))
    files = [pq.ParquetFile(name.removeprefix("file:")).metadata for name in chunks.inputFiles()]
    assert sum(f.num_rows for f in files) == 3
    assert max(f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)) <= 2


def test_training_holds_few_runs_at_a_time():
    lengths = np.random.default_rng(3).integers(1, 600, 3000)
    classes = np.random.default_rng(4).integers(0, markov.CLASSES, lengths.sum())
    tracemalloc.start()
    counts, _ = markov.expected_counts(markov.MarkovModel.random(), classes, np.cumsum(lengths))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80 * len(classes)
    assert counts[: markov.CLASSES + 1].sum() == pytest.approx(len(classes), rel=1e-4)
    assert counts[-1].sum() == pytest.approx((-(-lengths // markov.RUN)).sum(), rel=1e-4)
