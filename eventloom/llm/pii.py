"""Personal data: exact patterns, and terms that give away whom they stand with.

E-mail addresses, IP addresses, payment cards and phone numbers are found by pattern.
Redacting them alone is not enough when another term (a name, an account handle) always
occurs with the same address: whoever reads the term knows the address.  Following
information-theoretic sanitisation, the corpus itself tells how much a term t reveals of
a protected entity e: their pointwise mutual information, as a share of all information
in e, is 1 when t never occurs without e.  Terms above a threshold are protected too.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventloom.llm.staging import staged

KINDS = ("email", "ip", "card", "phone", "term")
_SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]{3,}")


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, found from each ``@`` outwards so that long words cost linear time."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL_PART.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def find_patterns(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every address and number, by start and then kind.

    Offsets count code points.  A candidate that fails its check (an IP part above 255,
    a card's length or check digit, a phone's length) is dropped as a whole.
    """
    found = [("email", *span) for span in _emails(text)]
    if "." in text:
        found += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text)
                  if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _mentions(docs: DataFrame, text: str) -> DataFrame:
    """Distinct texts with an address or number: ``entities``, other words ``terms``, ``copies``."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for value in batch["text"]:
                spans = find_patterns(value or "")
                if spans:
                    entities = {xxh64_intdigest(f"{kind} {value[start:end].lower()}") >> 1
                                for kind, start, end in spans}
                    # The words of an address itself are no other terms.
                    outside, done = [], 0
                    for _, start, end in spans:
                        outside.append(value[done:start])
                        done = max(done, end)
                    terms = {w.lower() for w in _WORD.findall(" ".join([*outside, value[done:]]))}
                    rows.append((xxh64_intdigest(value.encode("utf-8", "surrogatepass")) >> 1,
                                 list(entities), list(terms)))
            yield pd.DataFrame(rows, columns=["copy", "entities", "terms"])

    return (docs.select(F.col(text).alias("text"))
            .mapInPandas(found, "copy bigint, entities array<bigint>, terms array<string>")
            .groupBy("copy").agg(F.first("entities").alias("entities"), F.first("terms").alias("terms"),
                                 F.count("*").alias("copies")))


def _words(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Each document's distinct words of three letters or more, lower-cased."""
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(F.array_distinct(
        F.split(F.lower(text), r"[^\p{L}]+"))).alias("term")).where(F.length("term") >= 3)


def disclosing_terms(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     min_contexts: int = 3, min_disclosure: float = 0.95) -> DataFrame:
    """Per document and term: the terms in it that reveal a protected entity.

    A term may stand anywhere in a document with the entity.  A pair of entity and term
    counts when at least ``min_contexts`` different texts hold both, so copies of one text
    prove nothing.  Its disclosure is PMI(e; t) / IC(e) = 1 - log P(e | t) / log P(e), with
    probabilities over all documents, copies included.  Returns (``doc_id``, ``term``).
    """
    total = float(max(docs.count(), 2))
    seen = staged(_mentions(docs, text))
    # An entity in too few texts has no pair with enough of them.
    entities = (seen.select(F.explode("entities").alias("entity"), "copies").groupBy("entity")
                .agg(F.sum("copies").alias("entity_docs"), F.count("*").alias("texts"))
                .where(F.col("texts") >= min_contexts).drop("texts"))
    pairs = (seen.withColumn("entity", F.explode("entities")).join(entities, "entity")
             .select("entity", "entity_docs", "copies", F.explode("terms").alias("term"))
             .groupBy("entity", "entity_docs", "term")
             .agg(F.sum("copies").alias("both"), F.count("*").alias("texts"))
             .where(F.col("texts") >= min_contexts))
    words = _words(docs, doc_id, text)
    spread = words.groupBy("term").agg(F.count("*").alias("docs"))
    reveal = F.col("both") / F.greatest("docs", "both")
    alone = F.least(F.col("entity_docs") / F.lit(total), F.lit(0.999999))
    terms = staged(pairs.join(spread, "term")
                   .where(1 - F.log(reveal) / F.log(alone) >= min_disclosure)
                   .select("term").distinct())
    return words.join(terms, "term").select("doc_id", "term").distinct()


def _with_terms(docs: DataFrame, doc_id: str, text: str, **options) -> DataFrame:
    """(``row``, ``terms``): every row of ``docs`` whole, with the disclosing terms in it."""
    terms = staged(disclosing_terms(docs, doc_id, text, **options))
    rows = docs.select(F.struct("*").alias("row"))
    if terms.isEmpty():
        return rows.withColumn("terms", F.array().cast("array<string>"))
    by_doc = staged(terms.groupBy("doc_id").agg(F.collect_set("term").alias("terms")))
    return (rows.join(by_doc, F.col("row")[doc_id] == F.col("doc_id"), "left")
            .select("row", F.coalesce("terms", F.array().cast("array<string>")).alias("terms")))


def _all_spans(value: str | None, terms: Iterable[str]) -> list[tuple[str, int, int]]:
    """Patterns and disclosing ``terms`` of a text as sorted (kind, start, end)."""
    found, known = find_patterns(value or ""), set(terms)
    if known:
        found += [("term", *m.span()) for m in _WORD.finditer(value) if m[0].lower() in known]
        found.sort(key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    return found


def _cut(value: str | None, spans: Iterable[tuple[str, int, int]]) -> str | None:
    """``value`` with its sorted ``spans`` replaced by their kinds; overlapping ones together."""
    parts, done = [], 0
    for kind, start, end in spans if value else ():
        if start >= done:
            parts += [value[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, value[done:]]) if parts else value


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       **options) -> DataFrame:
    """``docs`` with ``spans``: all personal data of the whole text as (kind, start, end).

    Kinds are those of ``find_patterns`` and ``term`` for words that disclose a protected
    entity (see ``disclosing_terms``, which takes the ``options``).  Every row and column
    stays; null and empty texts have no spans; a column named ``spans`` is replaced.
    """

    @F.pandas_udf(_SPANS)
    def spans(texts: pd.Series, term_lists: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in _all_spans(value, terms)]
                          for value, terms in zip(texts, term_lists, strict=True)])

    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != "spans"]
    return (_with_terms(docs, doc_id, text, **options)
            .select(*kept, spans(F.col("row")[text], "terms").alias("spans")))


def redact_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         **options) -> DataFrame:
    """``docs`` with all personal data of ``text`` replaced by its kind in angle brackets.

    The same texts as ``redact(find_personal_data(docs))``, but found and replaced in one
    pass, so a task needs one Python worker instead of two.  Every row and column stays.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, term_lists: pd.Series) -> pd.Series:
        return pd.Series([_cut(value, _all_spans(value, terms))
                          for value, terms in zip(texts, term_lists, strict=True)], dtype=object)

    return _with_terms(docs, doc_id, text, **options).select(*[
        (cut(F.col("row")[text], "terms") if c == text else F.col("row")[c]).alias(c)
        for c in docs.columns])


def redact(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Replace every span of ``text`` by its kind in angle brackets and drop ``spans``.

    Overlapping spans are replaced together, under the kind of the first.  Rows without
    spans are unchanged, null texts included.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([_cut(value, [(m["kind"], m["start"], m["end"]) for m in marks])
                          for value, marks in zip(texts, found, strict=True)], dtype=object)

    return docs.withColumn(text, F.when(F.size(spans) > 0, cut(text, spans))
                           .otherwise(F.col(text))).drop(spans)
