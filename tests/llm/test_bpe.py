"""Token ids equal those of the tiktoken library, and decode to the same texts."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from slaterank.llm import bpe

# Made-up pieces of text: endings, spaces of all kinds, control signs, other scripts.
PIECES = ["a", "e", "th", "ing", " ", "  ", "\n", "\t", "'s", "'", "1", "23", "é", "ß", "中", "🙂", "\x1c", "zq", "aaaa", "<|endoftext|>"]


def ranks_file(name="byte_bpe_50k.tiktoken"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_ids_equal_the_library(name, monkeypatch):
    monkeypatch.setattr(bpe, "MOST_STATES", 2000)
    monkeypatch.setattr(bpe, "MOST_WORDS", 300)
    ranks = bpe.read_ranks(ranks_file(name))
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    own, decode, rng = bpe.Encoder(ranks), bpe.Decoder(ranks), random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(40)))
        ids = np.frombuffer(own.encode(text), "<i4").tolist()
        assert ids == plain.encode_ordinary(text)
        assert decode(ids) == text
        odd = [rng.randrange(len(ranks)) for _ in range(rng.randrange(20))]
        assert decode(odd) == plain.decode(odd)


def test_words_are_remembered_after_any_space():
    own = bpe.Encoder(bpe.read_ranks(ranks_file()))
    own.encode("one  two\n three four")
    assert {"two\n", "three", "four"} <= set(own.known)


def test_round_trip_of_a_table(spark):
    rng = random.Random(2)
    long = " ".join(rng.choice(PIECES) for _ in range(200_000)) + "b" * 100_000
    texts = [None, "", " ", "a cat.", "a cat.", long]
    rows = [(i, t, "kept", "lost") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` string, ids string")
    found = bpe.encode_round_trip(docs, ranks_file()).orderBy("doc_id").collect()
    assert [r.decoded for r in found] == [t or "" for t in texts]
    assert [len(r.ids) for r in found[:5]] == [0, 0, 1, 3, 3]
    assert {r["a.b"] for r in found} == {"kept"}
    assert bpe.encode_round_trip(docs.limit(0), ranks_file()).count() == 0
    nothing = docs.select(F.lit(None).cast("array<int>").alias("ids"))
    assert {r.decoded for r in bpe.decode_ids(nothing, ranks_file()).collect()} == {None}
