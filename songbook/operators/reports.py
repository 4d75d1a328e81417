"""Report lines: results rendered as numbered text lines, and their text sink."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType(
    [T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType())]
)


def write_report(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Write numbered lines below ``path``, as a table and as ``text`` in line order; return the table.

    The lines are worked out once, for the table.  The text is sorted over all tasks, and
    its part files follow each other in line order; a short report is a single file.
    """
    table = os.path.join(path, "lines")
    lines.select(*REPORT_SCHEMA.names).write.mode("overwrite").parquet(table)
    report = spark.read.schema(REPORT_SCHEMA).parquet(table)
    report.orderBy("line_no").select("line").write.mode("overwrite").text(os.path.join(path, "text"))
    return report


def report_lines(result: DataFrame, *lines: Column) -> DataFrame:
    """Numbered lines from a one-row result; lines that are NULL are left out."""
    numbered = [F.struct(F.lit(i).alias("line_no"), line.alias("line")) for i, line in enumerate(lines, 1)]
    return result.select(F.inline(F.array(*numbered))).where(F.col("line").isNotNull())


def filled(template: str, first: str, *others: str) -> Column:
    """A template filled with columns; NULL where the first one is NULL."""
    return F.when(F.col(first).isNotNull(), F.format_string(template, first, *others))
