"""Stupid-backoff language-model scores from corpus-wide n-gram counts.

A word scores c(previous, word) / c(previous) if the corpus holds the pair, else
0.4 * c(word) / N, as does a text's first word.

In documents that are counted themselves every pair has a count.  A document's sum of logs is
then a weighted sum over the logs of its n-grams' counts.  N-grams are shuffled to be counted,
packed with their places in blocks of documents, and the counts return to these blocks.
Documents outside the corpus are joined with its count table, first by pair, then by the word
that decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.staging import staged
from eventloom.llm.text import ngram_hashes, word_hashes, words

BACKOFF = 0.4

#: Stands for the number of all words in the count table.
_ALL_WORDS = 0

#: Documents whose n-grams travel together, and about how many n-grams one group counts at once.
BLOCK_ROWS, GROUP_GRAMS, LEAST_GROUPS = 1000, 2_000_000, 64


def _grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a text's words (odd numbers) and of its word pairs (even numbers)."""
    hashes = word_hashes(words(text))
    return ((hashes | np.uint64(1)).view(np.int64),
            (ngram_hashes(hashes, 2) & ~np.uint64(1)).view(np.int64))


def _weights(single: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of a text, their number, and how often each one's log count is added."""
    grams, at = np.unique(np.concatenate([pairs, single]), return_inverse=True)
    signs = np.repeat([1, -1], [len(pairs), len(single)])
    if len(single):
        signs[len(pairs)] += 1
        signs[-1] += 1
    return (grams, np.bincount(at, minlength=len(grams)),
            np.bincount(at, signs, len(grams)).astype(np.int64))


def _slices(batches: Iterator[pd.DataFrame], rows: int = 1000) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start:start + rows]


def gram_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(``gram``, ``n``) for every word and word pair of ``docs``, and the number of all words."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _slices(batches, 4000):
            found = [_grams(t) for t in part["text"]]
            grams, n = np.unique(np.concatenate([g for both in found for g in both]),
                                 return_counts=True)
            yield pd.DataFrame({"gram": grams, "n": n})
            yield pd.DataFrame({"gram": [_ALL_WORDS], "n": [sum(len(s) for s, _ in found)]})

    return (docs.select(F.col(text).alias("text")).mapInPandas(count, "gram bigint, n bigint")
            .groupBy("gram").agg(F.sum("n").alias("n")))


def frequent_grams(docs: DataFrame, text: str, share: float, sample_rows: int = 5000) -> np.ndarray:
    """Sorted n-grams that make up about ``share`` or more of all: at most 2 / ``share``.

    They are chosen from about ``sample_rows`` documents.  The choice decides which n-grams are
    counted without a shuffle, never a count.
    """
    some = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=1)
    counts = staged(gram_counts(some, text).where("n > 1"))
    total = counts.where(F.col("gram") == _ALL_WORDS).agg(F.sum("n")).first()[0] or 0
    often = counts.where((F.col("gram") != _ALL_WORDS) & (F.col("n") >= share * total))
    return np.sort(often.select("gram").toPandas()["gram"].to_numpy(np.int64))


def _places(grams: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``grams`` stands in the sorted ``among``, and whether it is there."""
    if not len(among):
        return np.zeros(len(grams), np.int64), np.zeros(len(grams), bool)
    at = np.minimum(np.searchsorted(among, grams), len(among) - 1)
    return at, among[at] == grams


def _exact_counts(docs: DataFrame, text: str, grams: np.ndarray) -> tuple[np.ndarray, int]:
    """How often all ``docs`` hold each of ``grams``, and how many words they have."""
    listed = docs.sparkSession.sparkContext.broadcast(grams)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The last place counts all words.
        n = np.zeros(len(listed.value) + 1, np.int64)
        for part in _slices(batches):
            found = [_grams(t) for t in part["text"]]
            at, known = _places(np.concatenate([g for both in found for g in both]), listed.value)
            n += np.bincount(at[known], minlength=len(n))
            n[-1] += sum(len(s) for s, _ in found)
        yield pd.DataFrame({"place": np.flatnonzero(n), "n": n[n > 0]})

    rows = (docs.select(F.col(text).alias("text")).mapInPandas(count, "place bigint, n bigint")
            .groupBy("place").agg(F.sum("n").alias("n")).toPandas())
    n = np.zeros(len(grams) + 1, np.int64)
    n[rows["place"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return n[:-1], int(n[-1])


def _summed(each: DataFrame) -> DataFrame:
    """Scores per document from rows of ``doc_id``, ``words`` and ``value``."""
    return (each.groupBy("doc_id").agg(F.sum("words").alias("n_words"), F.sum("value").alias("log_score"))
            .withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))))


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists that end before each of ``ends``."""
    return pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(values))


def _flat(table: pa.Table, column: str) -> np.ndarray:
    """The values of all lists of a column, one after another."""
    return pc.list_flatten(table[column]).to_numpy()


def _counted(table: pa.Table) -> pa.Table:
    """Replace the n-grams of one group by how often all documents hold them.

    A single occurrence has a log of 0 and is dropped.
    """
    codes = pc.list_flatten(table["grams"]).combine_chunks().dictionary_encode().indices.to_numpy()
    counts = np.bincount(codes, _flat(table, "n")).astype(np.int64)[codes]
    weights = _flat(table, "weights")
    kept = (counts > 1) & (weights != 0)
    ends = np.cumsum(pc.list_value_length(table["grams"]).to_numpy())
    ends = np.concatenate([[0], np.cumsum(kept)])[ends]
    return pa.table({**{c: table[c] for c in ("block", "ids", "words", "values")},
                     "places": _lists(_flat(table, "places")[kept], ends),
                     "weights": _lists(weights[kept], ends), "counts": _lists(counts[kept], ends)})


def _added(table: pa.Table) -> pa.Table:
    """Sums of logs of the documents of one block."""
    values = _flat(table, "values")
    logs = _flat(table, "weights") * np.log(_flat(table, "counts"))
    return pa.table({"doc_id": pc.list_flatten(table["ids"]), "words": pc.list_flatten(table["words"]),
                     "value": values + np.bincount(_flat(table, "places"), logs, len(values))})


def backoff_scores(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   share: float = 1e-5) -> DataFrame:
    """(``doc_id``, ``n_words``, ``log_score``, ``per_word``): natural logs, higher is likelier.

    Counts cover all words and word pairs of ``docs``.  Null and empty texts have 0 words,
    a sum of 0 and a null mean.  Rows that repeat an id are scored together.

    N-grams that make up ``share`` or more of all are counted first and sent to every task,
    so no single n-gram fills a group.  All others are shuffled once, in groups by hash.  A row
    holds the n-grams of one group in a block of documents, and each n-gram's place in
    the block instead of its document's id.  The counts go back to the block in the same form.
    """
    often = frequent_grams(docs, text, share)
    counts, total = _exact_counts(docs, text, often)
    shared = docs.sparkSession.sparkContext.broadcast((often, np.log(np.maximum(counts, 1))))
    first = float(np.log(BACKOFF / max(total, 1)))
    groups = max(LEAST_GROUPS, 2 * total // GROUP_GRAMS)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, logs = shared.value
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part, words, values, rare = batch.slice(start, BLOCK_ROWS), [], [], []
                for value in part["text"].to_pylist():
                    single, pairs = _grams(value)
                    grams, n, weight = _weights(single, pairs)
                    at, known = _places(grams, often)
                    words.append(len(single))
                    values.append(first * (len(single) > 0) + float(weight[known] @ logs[at[known]]))
                    rare.append((grams[~known], n[~known].astype(np.int32), weight[~known].astype(np.int32)))
                places = np.repeat(np.arange(len(rare), dtype=np.int16), [len(r[0]) for r in rare])
                grams, n, weights = map(np.concatenate, zip(*rare, strict=True))
                # Words and pairs apart, each by document: such lists compress well.
                group = (grams.view(np.uint64) >> np.uint64(1)) % np.uint64(groups)
                order = np.argsort(2 * group.astype(np.int64) + (grams & 1), kind="stable")
                ends = np.cumsum(np.bincount(group.astype(np.int64), minlength=groups))
                # The documents themselves travel with one of the block's rows.
                home = ((block >> 32) + block) % groups
                own = np.where(np.arange(groups) >= home, part.num_rows, 0)
                ids = pa.ListArray.from_arrays(np.concatenate([[0], own]).astype(np.int32), part["doc_id"])
                yield pa.RecordBatch.from_pydict({
                    "block": np.full(groups, block), "ids": ids, "words": _lists(np.array(words, np.int64), own),
                    "values": _lists(np.array(values), own), "places": _lists(places[order], ends),
                    "weights": _lists(weights[order], ends), "n": _lists(n[order], ends),
                    "group": np.arange(groups), "grams": _lists(grams[order], ends)})
                block += 1

    kind = docs.schema[doc_id].dataType.simpleString()
    block = f"block bigint, ids array<{kind}>, words array<bigint>, values array<double>, places array<smallint>"
    each = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(explode, f"{block}, weights array<int>, n array<int>, group bigint, grams array<bigint>")
            .groupBy("group").applyInArrow(_counted, f"{block}, weights array<int>, counts array<bigint>")
            .groupBy("block").applyInArrow(_added, f"doc_id {kind}, words bigint, value double"))
    return _summed(each)


def scores_against(docs: DataFrame, corpus: DataFrame, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Like ``backoff_scores``, with the counts of another ``corpus``, which backs off where it must.

    A word that the corpus lacks counts as if it stood there once.
    """
    counts = staged(gram_counts(corpus, text))
    total = counts.where(F.col("gram") == _ALL_WORDS).agg(F.sum("n")).first()[0] or 1

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _slices(batches):
            ids, found = part["doc_id"].to_numpy(), [_grams(t) for t in part["text"]]
            # The first word has no pair; a key that no pair has spreads these rows.
            spread = -1 - 2 * np.arange(len(part))
            yield pd.DataFrame({"doc_id": ids, "gram": spread, "previous": spread,
                                "word": [s[0] if len(s) else k for (s, _), k in zip(found, spread, strict=True)],
                                "times": [int(len(s) > 0) for s, _ in found], "words": [len(s) for s, _ in found]})
            each = [(s, p, *np.unique(p, return_index=True, return_counts=True)[1:]) for s, p in found]
            yield pd.DataFrame({"doc_id": np.repeat(ids, [len(at) for *_, at, _ in each]),
                                "gram": np.concatenate([p[at] for _, p, at, _ in each]),
                                "previous": np.concatenate([s[at] for s, _, at, _ in each]),
                                "word": np.concatenate([s[at + 1] for s, _, at, _ in each]),
                                "times": np.concatenate([n for *_, n in each]), "words": 0})

    kind = docs.schema[doc_id].dataType.simpleString()
    pairs = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        explode, f"doc_id {kind}, gram bigint, previous bigint, word bigint, times bigint, words bigint")
        .join(counts, "gram", "left"))
    found = F.col("n").isNotNull()
    decided = pairs.select(
        "doc_id", "words", "times", F.when(found, F.col("previous")).otherwise(F.col("word")).alias("gram"),
        F.when(found, F.lit(-1)).otherwise(F.lit(1)).alias("sign"),
        F.when(found, F.log("n")).otherwise(F.lit(float(np.log(BACKOFF / total)))).alias("value"))
    log_count = F.log(F.coalesce("n", F.lit(1)))
    return _summed(decided.join(counts, "gram", "left").select(
        "doc_id", "words", (F.col("times") * (F.col("value") + F.col("sign") * log_count)).alias("value")))
