"""Drop lines that many documents share.

Boilerplate such as menus, licence notes and cookie banners repeats line by
line across a corpus.  A line counts as repeated when its normalised form is
long enough and occurs in enough different documents.  One document, the one
with the largest id, keeps it.

Every line becomes a 128-bit digest, so the shuffles carry digests and never
line text.  Distinct (digest, document) pairs are counted per digest with
partial sums before the shuffle: a line found in a third of all documents sends one
row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.llm.tables import ascii_lower, documents, free_name, text_or_empty

BLANKS = " \t\n\x0b\x0c\r"


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _digest(line: Column, min_chars: int) -> Column:
    """Digest of a line's normalised form; NULL for lines too short to judge."""
    key = F.btrim(line, F.lit(BLANKS))
    return F.when(F.char_length(key) >= min_chars, F.md5(ascii_lower(key)))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Remove repeated lines from ``text``; add ``n_lines`` and ``n_dropped``.

    A line's key is the line without ASCII white space at its ends and with
    A-Z lower-cased.  Keys of at least ``min_chars`` code points that occur in
    at least ``min_docs`` different documents lose all their lines, except in
    the largest ``doc_id`` that holds them.  The other lines stay in order,
    joined by ``\\n``.

    A NULL text counts as empty, and an empty text is one empty line.  Rows
    that repeat a ``doc_id`` count as one document and are treated alike.  Rows
    without a ``doc_id`` pass through unchanged and do not count.  Existing
    columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    lines = _lines(text_or_empty("text"))
    pairs = (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.explode(F.transform(lines, lambda x: _digest(x, min_chars))).alias("digest"))
        .where(F.col("digest").isNotNull())
        .groupBy("digest", "doc_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    repeated = (
        pairs.groupBy("digest")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
        .select("digest", "keeper")
    )
    doc_key, gone = free_name(docs, "dropped_doc"), free_name(docs, "dropped_lines")
    drops = (
        pairs.join(repeated, "digest")
        .where(F.col("doc_id") != F.col("keeper"))
        .groupBy(F.col("doc_id").alias(doc_key))
        .agg(F.collect_list("digest").alias(gone))
    )
    joined = docs.join(drops, F.col("doc_id") == F.col(doc_key), "left")
    kept = F.filter(
        lines, lambda x: ~F.coalesce(F.array_contains(F.col(gone), _digest(x, min_chars)), F.lit(False))
    )
    text = F.when(F.col(gone).isNull(), text_or_empty("text")).otherwise(F.array_join(kept, "\n"))
    n_lines = F.size(lines).cast("long")
    n_dropped = F.when(F.col(gone).isNull(), F.lit(0)).otherwise(F.size(lines) - F.size(kept)).cast("long")
    return joined.withColumns({"n_lines": n_lines, "n_dropped": n_dropped, "text": text}).drop(doc_key, gone)


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and a digest of the remaining text for every document."""
    out = drop_repeated_lines(documents(spark, data_dir).select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
