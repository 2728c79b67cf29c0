"""Cleans a folder of documents for language-model training, stage by stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import drop_contaminated
from tidemark.llm.lines import dedup_lines
from tidemark.llm.pieces import encode_texts
from tidemark.llm.queries import PIECE_MODEL, TOXIC_FROM, held_out, table
from tidemark.llm.simhash import drop_near_duplicates
from tidemark.llm.storage import materialize
from tidemark.llm.toxicity import fit_toxicity, score_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays under the threshold."""
    labels = table(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), "toxic")
    scores = score_toxicity(docs, fit_toxicity(docs, labels))
    toxic = scores.filter(F.col("score") >= TOXIC_FROM).select(F.col("id").alias("_toxic_id"))
    return docs.join(toxic, docs["doc_id"] == toxic["_toxic_id"], "left_anti")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that an earlier document has."""
    kind = docs.schema["n_chars"].dataType
    return dedup_lines(docs).withColumn("n_chars", F.length("text").cast(kind))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are at most two bits apart."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def as_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of each document that is left."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("SimHash near-dedup", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("SentencePiece encoding", as_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies every stage to the documents, each to what the one before it wrote."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
