"""One query per corpus operator, each a function ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import benchmark_overlaps
from tidemark.llm.filter_audit import audit_filters, count_failures, distinct_and_all_words
from tidemark.llm.language import fit_languages, page_languages
from tidemark.llm.lines import dedup_lines
from tidemark.llm.nearest import nearest_vectors
from tidemark.llm.passages import cut_repeated_passages
from tidemark.llm.personal_data import KINDS, personal_data, spans_text
from tidemark.llm.pieces import encode_texts
from tidemark.llm.shards import interleave
from tidemark.llm.simhash import simhash_groups
from tidemark.llm.token_alignment import align_tokens, score_links
from tidemark.llm.toxicity import fit_toxicity, score_toxicity
from tidemark.llm.url_reputation import judge_urls

TOXIC_FROM = 0.7
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(doc_id):
    """The third of documents whose labels no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the shared runs of words."""
    return benchmark_overlaps(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")).withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, learnt from labels outside the held-out third."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = fit_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), "toxic"))
    return score_toxicity(docs, model).select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, checked by decoding them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return encode_texts(table(spark, tables_dir, "documents"), model).select(
        F.col("id").alias("doc_id"), "ids", F.size("ids").alias("n_ids"), "exact")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one repeats."""
    return dedup_lines(table(spark, tables_dir, "documents"), removed_col="removed_lines").select("doc_id", "text", "removed_lines")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash_groups(table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2).select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("group").alias("component_id"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's verdict by URL rules and host reputation, learnt from quality labels."""
    outcomes = table(spark, tables_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("good"))
    return judge_urls(table(spark, tables_dir, "pages"), outcomes, rules=URL_RULES).withColumnRenamed("id", "page_id")


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors.filter("vec_id % 20 = 0"), vectors, k=20).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's language from text, markup and address."""
    model = fit_languages(table(spark, tables_dir, "documents"))
    return page_languages(table(spark, tables_dir, "pages"), model).withColumnRenamed("id", "page_id")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: counts of strict matches and all spans."""
    found = personal_data(table(spark, tables_dir, "documents"))
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [(F.size("strict") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select(
        F.col("id").alias("doc_id"), *counts, F.sha2(spans_text(F.col("strict")).cast("binary"), 256).alias("base_sha256"),
        spans_text(F.concat("strict", "added")).alias("spans"), F.size("added").alias("n_added"))


def repeated_passages_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's bytes left after passages that earlier documents have."""
    return cut_repeated_passages(table(spark, tables_dir, "documents"), length=50).drop("kept").withColumnRenamed("id", "doc_id")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in one of eight shards that match the mixture of sources."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return interleave(docs, n_shards=8).select(
        "doc_id", "source", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source, in every order, with the good and toxic documents among it.

    A: under 200 words.  B: under half of the words differ.  C: over 2% capital
    letters.  D: markup characters.  E: an exact copy of an earlier document.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text", distinct_and_all_words(F.coalesce("text", F.lit(""))).alias("n"))
    marks = table(spark, tables_dir, "labels").select(
        F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    failed = [F.col("n.words") < 200, 100 * F.col("n.different") < 50 * F.col("n.words"),
              100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 2 * F.length("text"), F.col("text").rlike("[#$%&*|]")]
    return audit_filters(count_failures(docs, failed, marks, ["good", "toxic"]), "ABCDE", ["good", "toxic"])


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece tokenizer line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(table(spark, tables_dir, "documents"), os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_MODEL))
    return score_links(aligned).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
