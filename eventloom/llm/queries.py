"""One job per operator over the corpus tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.collision_search import nearest_vectors
from eventloom.llm.lexical_search import search_documents
from eventloom.llm.licenses import scan_licenses
from eventloom.llm.lm_scores import backoff_scores
from eventloom.llm.near_vectors import near_duplicate_vectors
from eventloom.llm.ngram_jaccard import jaccard_components
from eventloom.llm.packing import pack_documents
from eventloom.llm.pieces import encode_pieces
from eventloom.llm.pii import find_personal_data
from eventloom.llm.site_lines import drop_boilerplate_lines
from eventloom.llm.toxicity import fit_lexicon, score_toxicity
from eventloom.llm.url_templates import judge_urls

#: Sections of sites that are known to be wanted or not.
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; a checksum stands for each piece's ids."""
    pieces = pack_documents(_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, searched among all."""
    table = _table(spark, data_dir, "embeddings")
    return nearest_vectors(table, table.where("vec_id % 50 = 0"), k=5)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under the word pairs of all documents."""
    return backoff_scores(_table(spark, data_dir, "documents"))


def encoded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids, checked by decoding them again."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(_table(spark, data_dir, "documents"), model)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all embeddings at a cosine of 0.9 or more."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document, labels joined by commas."""
    found = scan_licenses(_table(spark, data_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components: five-word shingles, Jaccard similarity of 0.75 or more."""
    return jaccard_components(_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per pattern, and all spans as text."""
    found = find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    patterns = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(joined(patterns).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def lines_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that more than 5% of their source's documents carry."""
    return drop_boilerplate_lines(_table(spark, data_dir, "documents")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    lexicon = fit_lexicon(docs, _table(spark, data_dir, "labels").where(~held_out))
    scored = score_toxicity(docs.select("doc_id", "text"), lexicon)
    return scored.select("doc_id", held_out.alias("held_out"), "toxicity.score").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by weighted terms."""
    return search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL allowed or blocked, by rule or by the template of its path."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES)
