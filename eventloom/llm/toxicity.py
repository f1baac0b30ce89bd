"""Toxicity scores from a learned, weighted lexicon matched by an Aho-Corasick automaton.

Texts are folded first, so that look-alike letters, accents and digits written for
letters do not hide a term.  The summed weight of the terms found, as a whole and per
word, goes through a small logistic model.  Terms inside exception phrases do not count.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.text import shingle_set

#: Letters of other scripts that look like Latin ones, then digits and signs read as letters.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m",
    "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "β": "b", "ε": "e",
    "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
#: Harmless phrases that contain words often used as insults.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "trash collection", "clown fish",
              "pond scum", "worthless check", "idiot proof")
PREFIX_LENGTHS = (4, 5, 6)


def _fold_table() -> dict[int, str | None]:
    """Accented and full-width letters to their base letter; marks and zero-width signs to nothing."""
    table: dict[int, str | None] = {}
    for start, end in ((0xA0, 0x250), (0x1E00, 0x1F00), (0xFF01, 0xFF5F), (0x1D400, 0x1D800)):
        for code in range(start, end):
            base = unicodedata.normalize("NFKD", chr(code))[:1].lower()
            if base.isascii() and base.isalpha():
                table[code] = base
    table.update(dict.fromkeys([*range(0x300, 0x370), 0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF]))
    table.update({ord(k): v for k, v in LOOKALIKES.items()})
    return table


_FOLDS = _fold_table()


def fold(text: str | None) -> str:
    return (text or "").lower().translate(_FOLDS)


def _tokens(folded: str) -> list[str]:
    """Letter runs of a folded text."""
    return "".join([c if c.isalnum() else " " for c in folded]).split()


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms and the logistic model over what they add up to.

    A term that ends with ``*`` matches at the start of a longer word, others match
    whole words.
    """

    weights: dict[str, float]
    intercept: float
    slopes: tuple[float, float]
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (fold(phrase), None, False))
        for term, weight in self.weights.items():
            word = term.rstrip("*")
            known = found.get(word, None)
            # A whole word and a prefix may share their letters; the prefix covers both.
            if known is None or known[1] is not None and (term.endswith("*") or not known[2]):
                found.add_word(word, (word, weight, term.endswith("*")))
        if len(found):
            found.make_automaton()
        return found


def find_terms(folded: str, automaton: ahocorasick.Automaton) -> dict[int, tuple[str, float]]:
    """The heaviest term at each word start, leaving out words inside exception phrases."""
    hits: dict[int, tuple[str, float]] = {}
    spared: list[tuple[int, int]] = []
    if not len(automaton):
        return hits
    for end, (term, weight, is_prefix) in automaton.iter(folded):
        start = end + 1 - len(term)
        if start and folded[start - 1].isalnum():
            continue
        if not is_prefix and end + 1 < len(folded) and folded[end + 1].isalnum():
            continue
        if weight is None:
            spared.append((start, end))
        elif start not in hits or hits[start][1] < weight:
            hits[start] = (term, weight)
    if spared and hits:
        covered = {i for a, b in spared for i in range(a, b + 1)}
        hits = {k: v for k, v in hits.items() if k not in covered}
    return hits


def _evidence(total: float, n_words: int) -> tuple[float, float]:
    """The summed weight, damped, and the same per hundred words."""
    return math.log1p(total), math.log1p(100.0 * total / max(n_words, 1))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``: its ``score`` from 0 to 1, ``n_hits`` and the ``terms`` found.

    Only the text is read.  Null and empty texts have no hits and get the lowest score;
    repeated rows are scored each; an existing column ``toxicity`` is replaced.
    """

    @F.pandas_udf("score double, n_hits bigint, terms array<string>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        low, (whole, dense) = lexicon.intercept, lexicon.slopes
        automaton = lexicon.automaton()
        for batch in batches:
            rows = []
            for value in batch:
                folded = fold(value)
                hits = find_terms(folded, automaton)
                a, b = _evidence(sum(w for _, w in hits.values()), folded.count(" ") + 1)
                z = low + whole * a + dense * b
                rows.append((1 / (1 + math.exp(-max(-50.0, min(50.0, z)))), len(hits),
                             sorted({t for t, _ in hits.values()})))
            yield pd.DataFrame(rows, columns=["score", "n_hits", "terms"])

    return docs.withColumn("toxicity", score(text))


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distinct words and word beginnings of each text, and a key that near copies share."""
    for batch in batches:
        keys, found = [], []
        for value in batch["text"]:
            tokens = {t for t in _tokens(fold(value)) if 3 <= len(t) <= 30}
            found.append([*tokens, *{t[:n] + "*" for t in tokens for n in PREFIX_LENGTHS
                                     if len(t) > n}])
            shingles = shingle_set(value, 5)
            keys.append(int(shingles[0] >> np.uint64(1)) if len(shingles) else 0)
        yield pd.DataFrame({"toxic": batch["toxic"], "copy_key": keys, "terms": found})


def _pick_terms(incidence: dict[int, set[str]], odds: dict[str, float]) -> dict[str, float]:
    """Terms that keep explaining toxic documents which few chosen terms explain yet.

    Each chosen term halves the worth of the documents that hold it, so words that
    merely accompany known terms in a group of similar documents add too little.
    """
    worth = dict.fromkeys(incidence, 1.0)
    holders: dict[str, list[int]] = {}
    for doc, terms in incidence.items():
        for term in terms:
            holders.setdefault(term, []).append(doc)
    least = max(2.5, 0.004 * len(incidence))
    chosen: dict[str, float] = {}
    while holders:
        gains = {t: sum(worth[d] for d in docs) * odds[t] for t, docs in holders.items()}
        best = max(gains, key=lambda t: (gains[t], t))
        if gains[best] < least * odds[best]:
            break
        chosen[best] = odds[best]
        covered = holders.pop(best)
        for doc in covered:
            worth[doc] /= 2
        stem = best.rstrip("*")
        holders = {t: docs for t, docs in holders.items() if gains[t] >= least * odds[t]
                   and not (best.endswith("*") and t.startswith(stem))
                   and not (t.endswith("*") and stem.startswith(t[:-1]) and docs == covered)}
    return chosen


def _fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Newton steps for an L2-penalised logistic regression; the first column is the intercept."""
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (p - y) + penalty * beta
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(beta))
        step = np.linalg.solve(hessian, gradient)
        beta -= step
        if np.abs(step).max() < 1e-8:
            break
    return beta


def fit_lexicon(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000,
                exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn term weights and the score model from labelled documents.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1; null rows are skipped).  The model
    is fitted on about ``max_rows`` labelled rows, drawn by a hash of the id; near copies in
    that sample count once.  Without rows of both classes the lexicon is empty and every text
    scores 0.
    """
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    n = labels.count()
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
                         < F.lit(1_000_000 * max_rows // max(n, 1)))
    if drawn.count() <= 2 * max_rows:
        drawn = F.broadcast(drawn)
    sample = docs.select("doc_id", "text").join(drawn, "doc_id").select("toxic", "text")
    terms = (sample.mapInPandas(_features, "toxic int, copy_key bigint, terms array<string>")
             .dropDuplicates(["toxic", "copy_key"]).persist())
    size = {r["toxic"]: r["n"] for r in terms.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    bad, good = size.get(1, 0), size.get(0, 0)
    if not bad or not good:
        terms.unpersist()
        return Lexicon({}, -50.0, (0.0, 0.0), exceptions)
    each = terms.select("toxic", "copy_key", F.explode("terms").alias("term"))
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    ranked = (each.groupBy("term").agg(F.count_if(F.col("toxic") == 1).alias("bad"),
                                       F.count_if(F.col("toxic") == 0).alias("good"))
              .where(F.col("bad") >= max(3, bad // 500)).withColumn("odds", odds)
              .where(F.col("odds") > 2.0).select("term", "odds"))
    held = (each.where("toxic = 1").join(ranked, "term").groupBy("copy_key")
            .agg(F.collect_list(F.struct("term", "odds")).alias("terms")).collect())
    terms.unpersist()
    weights = {term: odds for r in held for term, odds in r["terms"]}
    draft = Lexicon(_pick_terms({r["copy_key"]: {t for t, _ in r["terms"]} for r in held}, weights),
                    0.0, (0.0, 0.0), exceptions)

    def evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = draft.automaton()
        for batch in batches:
            folded = [fold(t) for t in batch["text"]]
            pairs = [_evidence(sum(w for _, w in find_terms(t, automaton).values()),
                               t.count(" ") + 1) for t in folded]
            yield pd.DataFrame({"toxic": batch["toxic"], "a": [p[0] for p in pairs],
                                "b": [p[1] for p in pairs]})

    seen = sample.mapInPandas(evidence, "toxic int, a double, b double").toPandas()
    x = np.column_stack([np.ones(len(seen)), seen["a"], seen["b"]])
    beta = _fit_logistic(x, (seen["toxic"] == 1).to_numpy(float))
    return Lexicon(draft.weights, float(beta[0]), (float(beta[1]), float(beta[2])), exceptions)
