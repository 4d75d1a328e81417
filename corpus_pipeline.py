"""Corpus preparation: documents in, packed training windows out.

Each stage takes what the one before it kept.  ``run`` writes every stage's
result to the shared folder and reads it back, so a stage starts from a table
and not from all the work before it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.llm.decontaminate import find_items
from songbook.llm.lines import BLANKS, drop_repeated_lines
from songbook.llm.near_copies import drop_near_copies
from songbook.llm.packing import VOCABULARY, pack_documents
from songbook.llm.quality import judge_quality
from songbook.llm.tables import benchmark, documents, free_name, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents whose doc_id ``rejected`` doesn't return.

    Documents without an id are looked up by their content, so equal ones go or stay together.
    """
    content = F.xxhash64(F.lit("no id"), "text", "lang")
    key, name = F.coalesce("doc_id", content), free_name(docs, "rejected_id")
    ids = rejected(docs.withColumn("doc_id", key)).select(F.col("doc_id").alias(name)).distinct()
    return docs.join(ids, key == F.col(name), "left_anti")


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _without(docs, lambda rows: judge_quality(rows).where(~F.col("kept")))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that many documents share; documents left without words go."""
    # The operator adds its counts under these names.
    aside = {c: free_name(docs, f"own_{c}") for c in docs.columns if c.lower() in ("n_lines", "n_dropped")}
    out = drop_repeated_lines(docs.withColumnsRenamed(aside)).where(F.btrim("text", F.lit(BLANKS)) != "")
    out = out.drop("n_lines", "n_dropped").withColumnsRenamed({own: c for c, own in aside.items()})
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.char_length("text").cast(kind))
    return out.select(*docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, lambda rows: find_items(rows, benchmark(spark, data_dir)))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training windows; one row per piece."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_copies", near_copies),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
