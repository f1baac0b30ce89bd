"""Packing of tokenised documents along a space-filling curve.

Documents that share a training sequence should be related.  Each document's letter
sequences are counted by hash and projected to a few dimensions, whose cells are numbered
by a Hilbert curve: documents near each other on the curve are near each other in the
projection.  One range shuffle puts the texts in that order; each range is then tokenised
and cut into sequences as a stream.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventloom.llm.text import mix

DIMENSIONS, BITS, FEATURES = 4, 12, 4096
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MEMO_WORDS = 100_000
SLICE_ROWS = 500


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of the tokens (as bytes) and of the special tokens in a byte-level BPE file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocabulary = spec["model"]["vocab"]
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    as_byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(as_byte[c] for c in token): i for token, i in vocabulary.items()
             if token not in special}
    probe = "Don't  panic:\n 42 naïve (co-)words, 東京!"
    if np.frombuffer(ByteLevelEncoder(ranks, special).encode(probe), "<u4").tolist() != (
            Tokenizer.from_file(path).encode(probe, add_special_tokens=False).ids):
        raise ValueError(f"{path} is not a byte-level BPE with ids in merge order")
    return ranks, special


class ByteLevelEncoder:
    """Token ids of a byte-level BPE vocabulary, remembering the ids of words seen before.

    Gives what ``tokenizers`` gives with ``add_special_tokens=False``; words not seen yet
    are encoded by ``tiktoken`` from the same vocabulary, which takes a third of the time.
    """

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        self._bpe = tiktoken.Encoding("file", pat_str=_PATTERN, mergeable_ranks=ranks,
                                      special_tokens=special)
        self._special = tuple(special)
        self._memo: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        if any(s in text for s in self._special):
            ids = self._bpe.encode(text, allowed_special="all")
        else:
            ids = self._bpe.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids.

        Byte-level BPE starts a new word at a space between two other characters that are
        not white space, so the text is the sum of its words, each with the space before it.
        """
        memo = self._memo
        first, *words = text.split(" ")
        parts = list(map(memo.get, words))
        if None in parts:
            for i, part in enumerate(parts):
                if part is None:
                    word = words[i]
                    if not word or word[0].isspace() or word[-1].isspace():
                        return self._encode(text)
                    parts[i] = self._encode(" " + word)
                    if len(word) < 40:
                        if len(memo) >= _MEMO_WORDS:
                            memo.clear()
                        memo[word] = parts[i]
        if not first or first[-1].isspace():
            return self._encode(text)
        return b"".join([self._encode(first), *parts])

    def forget(self) -> None:
        """Free the memory of words seen; Python workers outlive their tasks."""
        self._memo.clear()


_encoders: dict[str, ByteLevelEncoder] = {}


def _encoder(path: str, vocabulary: Broadcast) -> ByteLevelEncoder:
    """The encoder of the file ``path``, which a Python worker builds once and keeps."""
    if path not in _encoders:
        _encoders.clear()
        _encoders[path] = ByteLevelEncoder(*vocabulary.value)
    return _encoders[path]


def _signs() -> np.ndarray:
    """A pseudo-random sign per hashed feature and dimension."""
    cells = np.arange(FEATURES * DIMENSIONS, dtype=np.uint64)
    return np.where(mix(cells + np.uint64(1)) & np.uint64(1), 1.0, -1.0).reshape(FEATURES, DIMENSIONS)


def project(text: str, signs: np.ndarray) -> np.ndarray:
    """Damped counts of hashed three-byte sequences in a few dimensions, at unit length."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.int32)
    if len(data) < 3:
        return np.zeros(DIMENSIONS)
    features = (data[:-2] * 961 + data[1:-1] * 31 + data[2:]) % FEATURES
    weights = np.log1p(np.bincount(features, minlength=FEATURES))
    return weights @ signs / np.sqrt(weights @ weights)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions of whole-numbered ``points`` (rows) on the Hilbert curve through their grid.

    Works on all rows at once: undo the rotations bit by bit, Gray-decode, interleave.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for i in range(n):
            flip = (x[i] & bit) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    carry = np.zeros_like(x[0])
    bit = 1 << (bits - 1)
    while bit > 1:
        carry = np.where(x[n - 1] & bit, carry ^ (bit - 1), carry)
        bit >>= 1
    x ^= carry
    keys = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            keys = (keys << 1) | ((x[i] >> b) & 1)
    return keys


def curve_keys(texts: pd.Series) -> pd.Series:
    """Each text's place on the Hilbert curve; null is read as empty."""
    signs = _signs()
    spots = np.array([project(t or "", signs) for t in texts]).reshape(-1, DIMENSIONS)
    cells = (1 << BITS) / (1 + np.exp(-1.7 * spots))
    return pd.Series(hilbert_keys(np.minimum(cells, (1 << BITS) - 1)), dtype="int64")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = 1024,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut all documents, in curve order, into sequences of ``length`` tokens.

    One row per piece of a document: ``doc_id``, ``start`` (its tokens before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit token ids), ``doc_tokens`` (the whole
    document with its end mark), ``sequence_id`` and ``offset`` within the sequence.  Only
    the last sequence of each range partition is shorter than ``length``.  Null and empty
    texts are a lone end mark; repeated rows are packed each.  ``tokenizer`` is a byte-level
    BPE file; the default is ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Parsing the file takes several times the memory of what is kept, so workers do not do it.
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))
    kind = docs.schema[doc_id].dataType.simpleString()
    place = F.pandas_udf(curve_keys, "bigint")
    # The id breaks ties, so that many copies of one text do not share a range.  Without a
    # given number of ranges Spark joins small ones, and few sequences stay part-filled.
    order = ["curve", F.xxhash64("doc_id"), "doc_id", "text"]
    ordered = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
               .withColumn("curve", place("text"))
               .repartitionByRange(*order[:3]).sortWithinPartitions(*order))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer, vocabulary)
        sequence, offset = TaskContext.get().partitionId() << 36, 0
        for batch in batches:
            # Only the texts of one slice are Python strings at a time.
            for some in range(0, batch.num_rows, SLICE_ROWS):
                part, rows = batch.slice(some, SLICE_ROWS), []
                for row, value in enumerate(part["text"].to_pylist()):
                    ids = encoder.encode(value or "") + bytes(4)
                    total, start = len(ids) // 4, 0
                    while start < total:
                        size = min(length - offset, total - start)
                        rows.append((row, start, size, ids[4 * start:4 * (start + size)], total,
                                     sequence, offset))
                        start, offset = start + size, offset + size
                        if offset == length:
                            sequence, offset = sequence + 1, 0
                row, *others = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(row)), *map(pa.array, others)],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        encoder.forget()

    return ordered.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, "
              "sequence_id bigint, offset bigint")
