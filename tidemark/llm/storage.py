"""Intermediate tables and broadcasts shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tidemark.plans.layout import checkpoint_root


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` as Parquet under the shared checkpoint folder and reads it back.

    This cuts the lineage in one pass and survives lost executors.  The tables
    stay there: the result that reads them is lazy, so the folder's own
    retention clears them.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/tidemark/llm/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
