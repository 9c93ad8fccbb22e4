"""Token ids of a corpus as flat binary files.

The output folder holds one pair of files per shard and a Parquet table, the
manifest, that lists them:

* ``*.bin``: token ids as little-endian unsigned integers, of 16 bits if the
  vocabulary allows it, else 32, without any header;
* ``*.idx``: little-endian 64-bit integers, first the n + 1 offsets of the shard's
  documents into its ids, then their n document ids (-2^63 for NULL);
* ``manifest``: shard, documents, tokens, files and ``base``, the number of ids in
  all earlier shards.

Documents are in ascending order of id across shards, NULL first. Each shard is
written by one task straight to storage; ``base`` is a prefix sum over the shards.
A task that is repeated writes files of its own, and only files of tasks that
succeeded are listed.

Defined cases: a NULL text is encoded as an empty one, so it has the end id only;
documents that share an id all appear, one after another; an empty table gives a
manifest without rows. Columns other than id and text are not read.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slaterank.session import shared_root

END_ID = 1
NULL_ID = -(1 << 63)
READ_IDS = 4_000_000
MANIFEST = "shard int, documents long, tokens long, width int, file string"
_loaded: dict[int, WordEncoder] = {}


# The character that stands for each byte in the vocabulary: its own if it is a visible one of
# Latin-1, else the next free one from 256 on.
_visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
_hidden = [byte for byte in range(256) if byte not in _visible]
_signs = {byte: byte for byte in _visible} | {byte: 256 + i for i, byte in enumerate(_hidden)}


def piece_pattern(tokenizer_json: str) -> str | None:
    """How a tokenizer cuts words up, if it lowers them and does nothing else to Latin-1 text."""
    config = json.loads(tokenizer_json)
    steps = [s["type"] for s in (config["normalizer"] or {}).get("normalizers", [])]
    cuts = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    if steps != ["NFC", "Replace", "Lowercase"] or [c["type"] for c in cuts] != ["Split", "ByteLevel"]:
        return None
    kept = cuts[0]["behavior"] == "Removed" and cuts[0]["invert"]
    plain = not cuts[1]["add_prefix_space"] and not cuts[1]["use_regex"]
    return cuts[0]["pattern"].get("Regex") if kept and plain else None


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words seen before.

    This holds for tokenizers that drop white space and never join across it. New words of
    Latin-1 go straight to the tokenizer's merges if it allows that (``piece_pattern``); all
    others pass through the whole tokenizer. ``most`` bounds the words remembered.
    """

    def __init__(self, tokenizer_json: str, most: int = 800_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.most = most
        self.known: dict[bytes, bytes] = {}
        pattern = piece_pattern(tokenizer_json)
        self.pieces = regex.compile(pattern).findall if pattern else None
        self.merges = self.tokenizer.model.tokenize
        # Other scripts, and the first sign of each of the tokenizer's control strings.
        added = self.tokenizer.get_added_tokens_decoder().values()
        control = "".join(re.escape(token.content[0]) for token in added)
        self.odd = re.compile(f"[^\\x00-\\xff]|[{control}]" if control else "[^\\x00-\\xff]").search

    def _ids(self, word: str) -> list[int]:
        if not self.pieces or self.odd(word):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        word = word.lower()
        if word.isalpha() and word.isascii():
            return [token.id for token in self.merges(word)]
        signs = [piece.encode().decode("latin-1").translate(_signs) for piece in self.pieces(word)]
        return [token.id for piece in signs for token in self.merges(piece)]

    def _learn(self, new: set[bytes]) -> None:
        kind = "H" if self.width == 2 else "I"
        self.known.update((word, array(kind, self._ids(word.decode())).tobytes()) for word in new)

    def encode(self, texts: list[bytes | None], end_id: int) -> list[bytes]:
        """The ids of each text and ``end_id``, as bytes."""
        end = np.array([end_id], f"<u{self.width}").tobytes()
        if len(self.known) > self.most:
            self.known.clear()
        return [self._encode((text or b"").split()) + end for text in texts]

    def _encode(self, words: list[bytes]) -> bytes:
        try:
            return b"".join(map(self.known.get, words))
        except TypeError:
            # A word is new.
            self._learn({word for word in words if word not in self.known})
            return b"".join(map(self.known.get, words))


def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each Python worker."""
    key = hash(tokenizer_json)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = WordEncoder(tokenizer_json)
    return _loaded[key]


def _storage(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = END_ID,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Encode ``docs`` into ``folder`` and return the manifest.

    ``folder`` is a path or URI that all executors reach. The texts are dealt out
    by ranges of ids and encoded where they land, so only one shuffle of the texts
    is needed. The random tie spreads an id that many rows share.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = next(batches, None)
        if first is None:
            return
        encoder, (store, root) = _encoder(vocabulary.value), _storage(folder)
        shard = TaskContext.get().partitionId()
        name = f"tokens-{shard:06d}-{uuid.uuid4().hex}"
        ids, lengths = [], []
        with store.open_output_stream(f"{root}/{name}.bin") as out:
            for batch in (b for group in ([first], batches) for b in group):
                for at in range(0, batch.num_rows, 1000):
                    part = batch.slice(at, 1000)
                    ids.append(part["id"].fill_null(NULL_ID).to_numpy(zero_copy_only=False))
                    for row in encoder.encode(part["text"].to_pylist(), end_id):
                        out.write(row)
                        lengths.append(len(row) // encoder.width)
        offsets = np.concatenate([[0], np.cumsum(lengths, dtype="<i8")])
        with store.open_output_stream(f"{root}/{name}.idx") as out:
            out.write(offsets.astype("<i8").tobytes())
            out.write(np.concatenate(ids).astype("<i8").tobytes())
        row = [shard, len(lengths), int(offsets[-1]), encoder.width, name]
        names = ["shard", "documents", "tokens", "width", "file"]
        types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

    store, root = _storage(folder)
    store.create_dir(root, recursive=True)
    order = [F.col("id").asc_nulls_first(), F.col("tie")]
    shards = (
        docs.select(
            F.col(doc_id).cast("long").alias("id"),
            F.col(text).cast("binary").alias("text"),
            F.rand(17).alias("tie"),
        )
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("id", "text")
        .mapInArrow(write, MANIFEST)
        .collect()
    )
    base, rows = 0, []
    for shard in sorted(shards):
        rows.append((*shard, base))
        base += shard.tokens
    manifest = f"{folder}/manifest"
    spark.createDataFrame(rows, f"{MANIFEST}, base long").coalesce(1).write.parquet(manifest)
    return spark.read.parquet(manifest)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder``: doc_id, start among all ids, and the ids.

    The ids come as a binary column of little-endian 32-bit integers. Local files
    are mapped into memory; others are read in pieces.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _storage(folder)
        local = isinstance(store, fs.LocalFileSystem)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            path, n = f"{root}/{shard['file']}", shard["documents"]
            with store.open_input_file(f"{path}.idx") as f:
                index = np.frombuffer(f.read(), "<i8")
            offsets, ids = index[: n + 1], index[n + 1 :]
            source = pa.memory_map(f"{path}.bin") if local else store.open_input_file(f"{path}.bin")
            with source:
                at = 0
                while at < n:
                    end = np.searchsorted(offsets, offsets[at] + READ_IDS, "right") - 1
                    end = min(max(int(end), at + 1), n)
                    source.seek(int(offsets[at]) * shard["width"])
                    raw = source.read(int(offsets[end] - offsets[at]) * shard["width"])
                    flat = np.frombuffer(raw, f"<u{shard['width']}").astype("<u4")
                    bounds = (offsets[at : end + 1] - offsets[at]) * 4
                    tokens = pa.Array.from_buffers(
                        pa.large_binary(),
                        end - at,
                        [None, pa.py_buffer(bounds.astype("<i8")), pa.py_buffer(flat)],
                    )
                    doc_ids = pa.array(ids[at:end], mask=ids[at:end] == NULL_ID)
                    starts = pa.array(offsets[at:end] + shard["base"])
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids, starts, tokens.cast(pa.binary())], ["doc_id", "start", "ids"]
                    )
                    at = end

    manifest = spark.read.parquet(f"{folder}/manifest")
    # One shard to a task, as far as there are tasks.
    tasks = max(1, min(manifest.count(), 10_000))
    return manifest.repartitionByRange(tasks, "shard").mapInArrow(
        read, "doc_id long, start long, ids binary"
    )


def encode_corpus(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``docs`` as token files to the shared folder and sum up what they hold.

    Returns, read back from the files, each document's first position, its number
    of ids and their CRC-32.
    """
    spark = docs.sparkSession
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    folder = f"{shared_root(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(docs, folder, tokenizer_file)
    return read_tokens(spark, folder).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token files: position, length and checksum of each."""
    return encode_corpus(spark.read.parquet(f"{data_dir}/documents.parquet"))
