"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm import pii
from eventloom.llm.ngram_jaccard import jaccard_components
from eventloom.llm.packing import pack_documents
from eventloom.llm.site_lines import drop_boilerplate_lines
from eventloom.llm.staging import small_side, staged
from eventloom.llm.toxicity import fit_lexicon, score_toxicity


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def _beside(docs: DataFrame, added: str, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step`` of ``docs`` without the column it adds; a column of that name in ``docs`` stays."""
    own = f"{added} of the documents"
    return (step(docs.withColumnRenamed(added, own)).drop(added).withColumnRenamed(own, added)
            .select(*docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half; null and empty texts stay."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    lexicon = fit_lexicon(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)
    return _beside(docs, "toxicity",
                   lambda d: score_toxicity(d, lexicon).where("toxicity.score < 0.5"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the boilerplate lines of their source."""
    return _beside(docs, "n_lines_dropped", lambda d: _with_length(drop_boilerplate_lines(d)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate component, the one with the smallest id.

    Rows without an id stay, and so do repeated rows of the document that is kept.
    """
    copies = staged(jaccard_components(docs).where("doc_id != component_id").select("doc_id"))
    return (docs.join(small_side(copies, copies.count()), "doc_id", "left_anti")
            .select(*docs.columns))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _with_length(pii.redact_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens, one row per piece of a document."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("near-duplicate dedup", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
