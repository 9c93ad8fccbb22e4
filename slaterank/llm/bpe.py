"""Byte-level BPE token ids of texts, and texts of token ids.

A text is split by ``SPLIT``, and each piece is encoded on its own. The merges are
compiled into a finite-state transducer that reads a piece byte by byte:

* A sequence of tokens is what the merges make of a piece just if they leave each two
  neighbours as they are. So a guess at the tokens read so far needs only its last token
  and the bytes of the next one.
* A state of the transducer is the set of all guesses that are still open. They began within
  the length of the longest token, so they are few and time is linear in the piece.
* What is read so far always has exactly one sequence of tokens, and each arc puts out the
  last of them. The tokens of the whole piece are picked from its end: the last one tells
  where the one before it ends.
* States and their arcs are made when a text first needs them. Each Python worker keeps at
  most ``MOST_STATES``, and starts anew beyond that.

Decoding runs tokens through a machine whose states are the bytes of an unfinished
character, so characters that span tokens come out whole. Bytes that are no UTF-8 become
U+FFFD.

Defined cases: a NULL or empty text has no tokens, and a NULL list of ids gives a NULL
text; control strings in a text are ordinary text; very long texts and pieces take time
and memory in proportion to their length. Only the given column is read, so repeated rows
and other columns do not matter, and an empty table gives an empty one.
"""

from __future__ import annotations

import base64
import codecs
import gc
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How the vocabulary's texts are split: English endings, letters, digits, other signs, space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_STATES = 300_000
MOST_WORDS = 300_000
LONG_WORD = 40
ROWS = 500
_loaded: dict[int, tuple[Callable, Callable]] = {}


class _State(dict):
    """Arcs by byte: the last token of what is read then, and the next state; made when
    first taken.

    ``guesses`` are pairs: the last token (-1 for none), and the node of ``Transducer.nodes``
    for the bytes read of the next one.
    """

    __slots__ = ("guesses", "machine")

    def __init__(self, machine: Transducer, guesses: tuple):
        self.machine, self.guesses = machine, guesses

    def __missing__(self, byte: int) -> tuple[int, _State]:
        self[byte] = arc = self.machine.arc(self.guesses, byte)
        return arc


class Transducer:
    """The merges of ``ranks`` as a transducer from bytes to token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        # A tree of all tokens: node * 256 + byte gives the next node, 0 is its root.
        self.nodes: dict[int, int] = {}
        ends = {}
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.nodes.setdefault(node << 8 | byte, len(self.nodes) + 1)
            ends[node] = rank
        self.token_at = [ends.get(node, -1) for node in range(len(self.nodes) + 1)]
        inner = {key >> 8 for key in self.nodes}
        self.goes_on = [node in inner for node in range(len(self.nodes) + 1)]
        self.built: dict[int, tuple[list, list]] = {}
        self.clear()

    def clear(self) -> None:
        self.states: dict[tuple, _State] = {}
        self.apart: dict[int, bool] = {}
        self.start = _State(self, ((-1, 0),))

    def edges(self, token: int) -> tuple[list, list]:
        """The parts that stand first, and last, in ``token`` while merges build it.

        Each comes with the rank of the merge that takes it into a longer part.
        """
        found = self.built.get(token)
        if found is None:
            parts = [bytes([byte]) for byte in self.tokens[token]]
            first, last, none = [], [], len(self.ranks)
            while len(parts) > 1:
                joined = [self.ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
                rank = min(joined)
                if rank == none:
                    raise ValueError(f"no merges build the token {self.tokens[token]!r}")
                at = joined.index(rank)
                if at == 0:
                    first.append((parts[0], rank))
                if at == len(parts) - 2:
                    last.append((parts[-1], rank))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            found = self.built[token] = [*first, (parts[0], none)], [*last, (parts[0], none)]
        return found

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the merges keep two neighbouring tokens as they are.

        They do unless two parts that meet at the border have a merge of their own that is
        due before either part is merged away from it. Of equal merges the left one is first.
        """
        ranks, none = self.ranks, len(self.ranks)
        ends, starts = iter(self.edges(left)[1]), iter(self.edges(right)[0])
        (a, until_a), (b, until_b) = next(ends), next(starts)
        while True:
            rank = ranks.get(a + b, none)
            if rank < until_a and rank <= until_b and rank != none:
                return False
            if until_a == until_b == none:
                return True
            if until_a <= until_b:
                a, until_a = next(ends)
            else:
                b, until_b = next(starts)

    def arc(self, guesses: tuple, byte: int) -> tuple[int, _State]:
        after, last = [], -1
        nodes, goes_on, token_at, apart = self.nodes, self.goes_on, self.token_at, self.apart
        for left, node in guesses:
            node = nodes.get(node << 8 | byte)
            if node is None:
                continue
            if goes_on[node]:
                after.append((left, node))
            token = token_at[node]
            if last < 0 <= token:
                pair = left << 32 | token
                stays = left < 0 or apart.get(pair)
                if stays is None:
                    stays = apart[pair] = self.stay_apart(left, token)
                if stays:
                    last = token
        key = (*after, (last, 0))
        state = self.states.get(key)
        if state is None:
            state = self.states[key] = _State(self, key)
        return last, state

    def encode(self, piece: bytes) -> list[int]:
        lasts, state = [], self.start
        for byte in piece:
            last, state = state[byte]
            lasts.append(last)
        out, end = [], len(piece)
        while end:
            out.append(token := lasts[end - 1])
            end -= self.lengths[token]
        return out[::-1]


class Encoder:
    """Encodes texts by a table of ranks; remembers words seen before."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = Transducer(ranks)
        # Ids of what stands between two cuts, and of the space before it.
        self.known: dict[str, bytes] = {}
        # Those known before ``known`` was last full. Words in use move back from there.
        self.older: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT).findall
        # A piece never reaches from before a space to the other sign that follows it.
        self.cut = re.compile(r" (?=\S)").split

    def _read(self, text: str) -> bytes:
        """Ids of a text, piece by piece."""
        machine = self.transducer
        if len(machine.states) > MOST_STATES:
            machine.clear()
            gc.collect()
        ids = array("i")
        for piece in self.split(text):
            ids.extend(machine.encode(piece.encode()))
        return ids.tobytes()

    def encode(self, text: str | None) -> bytes:
        """Token ids as 32-bit integers."""
        if len(self.known) > MOST_WORDS:
            self.known, self.older = {}, self.known
        first, *words = self.cut(text or "")
        found = list(map(self.known.get, words))
        if None in found:
            found = [ids or self._learn(word) for ids, word in zip(found, words)]
        return self._read(first) + b"".join(found)

    def _learn(self, word: str) -> bytes:
        ids = self.known.get(word) or self.older.get(word) or self._read(f" {word}")
        if len(word) < LONG_WORD:
            self.known[word] = ids
        return ids


class _Unfinished(dict):
    """Steps by token from a state of the UTF-8 machine: new characters, next state."""

    __slots__ = ("known", "pending", "tokens")

    def __init__(self, pending: bytes, tokens: dict[int, bytes], known: dict):
        self.pending, self.tokens, self.known = pending, tokens, known
        known[pending] = self

    def __missing__(self, token: int) -> tuple[str, _Unfinished]:
        raw = self.pending + self.tokens[token]
        text, used = codecs.utf_8_decode(raw, "replace", False)
        rest = raw[used:]
        state = self.known.get(rest)
        self[token] = step = text, state or _Unfinished(rest, self.tokens, self.known)
        return step


class Decoder:
    """Texts of token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.whole = _Unfinished(b"", {rank: token for token, rank in ranks.items()}, {})

    def __call__(self, ids: Iterable[int]) -> str:
        out, state = [], self.whole
        for token in ids:
            text, state = state[token]
            out.append(text)
        if state.pending:
            out.append("�")
        return "".join(out)


def _loaded_for(ranks: dict[bytes, int]) -> tuple[Callable, Callable]:
    """An encoder and a decoder for each Python worker."""
    key = hash(frozenset(ranks.items()))
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Encoder(ranks).encode, Decoder(ranks)
    return _loaded[key]


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks in a file with a base64 token and its rank on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def encode_round_trip(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``docs`` with ``ids``, the token ids of ``text``, and ``decoded``, the text of those ids.

    Input columns of these names are replaced. Rows pass in small batches, so few long texts
    are held at a time.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))
    # As one column, input columns may have any names.
    whole = docs.select(F.struct("*").alias("row"))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, decode = _loaded_for(ranks.value)
        # Only states make cycles, and those are collected when they are dropped. Until then
        # the collector would walk all of them again and again.
        gc.disable()
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS)):
            rows = [np.frombuffer(encode(text.as_py()), "i4") for text in batch["row"].field("text")]
            ends = pa.array(np.cumsum([0, *map(len, rows)], dtype="i4"))
            ids = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(rows)))
            texts = pa.array([decode(row.tolist()) for row in rows], pa.string())
            yield pa.RecordBatch.from_arrays([batch["row"], ids, texts], ["row", "ids", "decoded"])
        gc.enable()

    schema = T.StructType([*whole.schema.fields])
    schema.add("ids", T.ArrayType(T.IntegerType())).add("decoded", T.StringType())
    columns = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in ("ids", "decoded")]
    return whole.mapInArrow(code, schema).select(*columns, "ids", "decoded")


def decode_ids(lists: DataFrame, ranks_file: str) -> DataFrame:
    """``lists`` with ``decoded``, the text of its column ``ids``."""
    ranks = lists.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        _, decode = _loaded_for(ranks.value)
        return pa.array([None if row is None else decode(row) for row in ids.to_pylist()], pa.string())

    return lists.withColumn("decoded", decoded("ids"))


def token_digests(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Number and SHA-256 of each document's token ids, and SHA-256 of the decoded text."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encode_round_trip(docs, ranks_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
