"""Unigram piece encoding and decoding with the pieces and scores of a SentencePiece model.

The best split of a word maximises the sum of its pieces' scores.  Pieces lie in a
double-array trie over UTF-8 bytes; new words are walked through it together, one numpy
step per byte, and remembered.  A character that no piece covers becomes its bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
_SEGMENT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
_MEMO_WORDS = 400_000
#: Characters of all words split together: a table of 25 bytes for each.
_CELLS = 1_000_000


class DoubleArrayTrie:
    """Byte strings as transitions ``next = base[state] + byte``, valid if ``check[next]`` is ``state``."""

    def __init__(self, entries: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        value = [-1]
        for key, number in entries.items():
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    value.append(-1)
                node = children[node][byte]
            value[node] = number
        size = 2 * len(children) + 70_000
        self.base, self.check = np.zeros(size, np.int64), np.full(size, -1, np.int64)
        self.value = np.full(size, -1, np.int64)
        taken, place, search = bytearray(size), {0: 0}, 256
        taken[:256] = b"\1" * 256
        for node, kids in enumerate(children):
            if not kids:
                continue
            low, tried = min(kids), 0
            cell = taken.find(0, search)
            while any(taken[cell - low + byte] for byte in kids):
                cell, tried = taken.find(0, cell + 1), tried + 1
            if tried > 20:
                search = cell  # nearly full up to here: later nodes start further on
            start, at = cell - low, place.pop(node)
            self.base[at] = start
            for byte, kid in kids.items():
                taken[start + byte] = 1
                place[kid] = start + byte
                self.check[start + byte], self.value[start + byte] = at, value[kid]
        # Leaves keep base 0; their transitions fail because no check names them.


class PieceModel:
    """Encoder and decoder for one model file."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.scores = np.array([model.get_score(i) for i in range(size)])
        normal = {p.encode(): i for i, p in enumerate(self.pieces)
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                          or model.is_unused(i))}
        inner = [p for p in self.pieces if SPACE in p.lstrip(SPACE)]
        if inner:
            raise ValueError(f"pieces span several words, such as {inner[0]!r}")
        self.trie, self.longest = DoubleArrayTrie(normal), max(map(len, normal))
        self.unknown = model.unk_id()
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.as_byte = {i: b for b, i in self.byte_ids.items()}
        # A character without a piece is worse than any piece.
        self.penalty = self.scores[list(normal.values())].min() - 10
        self._memo: dict[str, np.ndarray] = {}

    def split_words(self, words: list[str]) -> list[np.ndarray]:
        """Viterbi over all ``words`` at once; returns their piece ids."""
        coded = [w.encode("utf-8", "surrogatepass") for w in words]
        longest, count = max(map(len, coded)), len(words)
        text = np.zeros((count, longest + 1), np.int64)
        for row, word in zip(text, coded, strict=True):
            row[:len(word)] = np.frombuffer(word, np.uint8)
        length = np.array([len(w) for w in coded])
        best = np.full((count, longest + 5), -np.inf)
        best[:, 0] = 0
        back = np.zeros((count, longest + 5), np.int64)
        piece = np.full((count, longest + 5), -1, np.int64)
        base, check, value = self.trie.base, self.trie.check, self.trie.value
        lead = text >= 0xC0
        step = 1 + lead + (text >= 0xE0) + (text >= 0xF0)
        for start in range(longest):
            rows = np.flatnonzero((start < length) & (best[:, start] > -np.inf))
            if not len(rows):
                continue
            whole = np.zeros(count, bool)  # a piece covers exactly this character
            live, state = rows, np.zeros(len(rows), np.int64)
            for at in range(start, min(longest, start + self.longest)):
                to = base[state] + text[live, at]
                good = (check[np.minimum(to, len(check) - 1)] == state) & (at < length[live])
                live, state = live[good], to[good]
                if not len(live):
                    break
                ends = value[state] >= 0
                hit, number = live[ends], value[state[ends]]
                whole[hit[at + 1 - start == step[hit, start]]] = True
                score = best[hit, start] + self.scores[number]
                better = score > best[hit, at + 1]
                hit = hit[better]
                best[hit, at + 1], back[hit, at + 1] = score[better], start
                piece[hit, at + 1] = number[better]
            bare = rows[~whole[rows]]
            end = start + step[bare, start]
            score = best[bare, start] + self.penalty
            better = score > best[bare, end]
            bare, end = bare[better], end[better]
            best[bare, end], back[bare, end], piece[bare, end] = score[better], start, -1
        out = []
        for i, word in enumerate(coded):
            ids, end = [], len(word)
            while end > 0:
                start = int(back[i, end])
                if piece[i, end] >= 0:
                    ids.append(int(piece[i, end]))
                elif self.byte_ids:
                    ids += [self.byte_ids[b] for b in reversed(word[start:end])]
                else:
                    ids.append(self.unknown)
                end = start
            out.append(np.array(ids[::-1], np.int32))
        return out

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; every text is read as if a space stood before it."""
        memo = self._memo
        if len(memo) > _MEMO_WORDS:
            memo.clear()
        split = [_SEGMENT.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = sorted({w for words in split for w in words if w not in memo}, key=len)
        start = 0
        while start < len(new):
            # Words of like length together, as long as their table keeps to its size.
            end = start + 1
            while (end < len(new) and (end - start + 1) * len(new[end]) <= _CELLS
                   and len(new[end]) <= 2 * len(new[start]) + 4):
                end += 1
            memo.update(zip(new[start:end], self.split_words(new[start:end]), strict=True))
            start = end
        return [np.concatenate([memo[w] for w in words]) if words else np.empty(0, np.int32)
                for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids: bytes joined to characters, markers back to spaces."""
        parts = [bytes([self.as_byte[i]]) if i in self.as_byte else self.pieces[i].encode()
                 for i in ids.tolist()]
        text = b"".join(parts).decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def _model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_pieces(docs: DataFrame, model: str, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Per row: ``doc_id``, the piece ``ids``, ``n_pieces``, ``n_bytes`` and ``round_trip``.

    ``n_bytes`` counts pieces that stand for single bytes.  ``round_trip`` tells whether
    decoding gives the text back; only texts that hold the marker U+2581 themselves do
    not.  Null and empty texts have no pieces; repeated rows are encoded each.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = _model(model)
        as_bytes = np.array(sorted(pieces.as_byte), np.int32)
        for batch in batches:
            for some in range(0, len(batch), 500):
                part = batch.iloc[some:some + 500]
                texts = [t or "" for t in part["text"]]
                ids = pieces.encode_batch(texts)
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy(), "ids": ids, "n_pieces": [len(i) for i in ids],
                    "n_bytes": [int(np.isin(i, as_bytes).sum()) for i in ids],
                    "round_trip": [pieces.decode(i) == t for i, t in zip(ids, texts, strict=True)]})

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        encode, f"doc_id {kind}, ids array<int>, n_pieces bigint, n_bytes bigint, round_trip boolean")
