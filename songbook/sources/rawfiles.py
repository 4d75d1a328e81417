"""Raw dump files as physical lines with positions: a parallel reader and a writer.

Spark's text source splits large files into byte ranges and reads them in
parallel, but it reports neither line numbers nor byte offsets, and its
default line splitting hides which terminator ended a line.  This reader:

1. scans the files with ``lineSep='\\n'``, so a CR of a CRLF stays at the end
   of the value and a lone CR stays inside it;
2. computes, per file split, running byte and line counts in a pandas step
   over each partition's rows in file order (no shuffle, Arrow batches);
3. sums the splits into a small table of base offsets per file, which also
   tells files whose byte order mark the text source has taken away;
4. adds the bases back and splits each value at lone CRs into physical lines
   with JVM array functions.

Every line is read exactly once, however the files are split.

A dump may also be stored in parts, cut at line ends::

    folder/file_name=lyrics.csv/part=0/...
    folder/file_name=lyrics.csv/part=1/...

Line numbers and offsets then run on from part to part.  ``write_dump_parts``
writes this layout from lines, so that no task holds more than one part.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songbook.session import folder_names, ship_by_value

BYTE_ORDER_MARK = "\ufeff"
MARK_BYTES = 3

#: Bytes of text in one part of a dump.
PART_BYTES = 16 << 20

_LOCAL_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("part", T.LongType()),
        T.StructField("block", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("nbytes", T.LongType()),
        T.StructField("ends_cr", T.BooleanType()),
        T.StructField("local_off", T.LongType()),
        T.StructField("local_line", T.LongType()),
    ]
)


def _local_positions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Exclusive running byte and line counts per file split, in read order."""
    split = ["file_name", "part", "block"]
    carry: dict[tuple[str, int, int], tuple[int, int]] = {}
    for pdf in batches:
        if pdf.empty:
            continue
        sizes = pd.DataFrame({"local_off": pdf["nbytes"] + 1, "local_line": pdf["nlines"]})
        groups = sizes.groupby([pdf[c] for c in split], sort=False)
        before = groups.cumsum() - sizes
        for key, rows in groups.indices.items():
            base = carry.get(key, (0, 0))
            before.iloc[rows] += base
            total = before.iloc[rows[-1]] + sizes.iloc[rows[-1]]
            carry[key] = (int(total["local_off"]), int(total["local_line"]))
        yield pd.concat([pdf[[*split, "value", "nbytes", "ends_cr"]], before.astype("int64")], axis=1)


ship_by_value(__name__)


def _scan(spark: SparkSession, paths: str | list[str], base_path: str | None) -> DataFrame:
    """Values between line feeds, with the file and the part that they belong to."""
    reader = spark.read.option("lineSep", "\n")
    folder = base_path or (paths if isinstance(paths, str) else None)
    if folder and any(name.startswith("file_name=") for name in folder_names(spark, folder)):
        raw = reader.schema("value string, file_name string, part long").option("basePath", folder).text(paths)
        return raw.select("file_name", "part", "value", "_metadata")
    return reader.text(paths).select(F.col("_metadata.file_name"), F.lit(0).cast("long").alias("part"), "value", "_metadata")


def _bases(scanned: DataFrame) -> DataFrame:
    """Per file split: bytes and lines of its dump before it, the end of its part and its byte order mark."""
    split = scanned.groupBy("file_name", "part", "block", "file_size").agg(
        F.sum(F.col("nbytes") + 1).alias("counted"), F.sum("nlines").alias("lines")
    )
    part = Window.partitionBy("file_name", "part")
    # A file's values fall short of its size by a byte order mark, or exceed it by the
    # line feed that its last line doesn't have.
    surplus = F.sum("counted").over(part) - F.col("file_size")
    mark = F.when(surplus < 0, MARK_BYTES).otherwise(0)
    is_first = F.col("block") == F.min("block").over(part)
    is_last = F.col("block") == F.max("block").over(part)
    split = split.withColumn("mark", F.when(is_first, mark).otherwise(0)).withColumn(
        "size", F.col("counted") + F.col("mark") - F.when(is_last, surplus + mark).otherwise(0)
    )
    dump = Window.partitionBy("file_name").orderBy("part", "block")
    before = dump.rowsBetween(Window.unboundedPreceding, -1)
    return split.select(
        "file_name",
        "part",
        "block",
        "mark",
        F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base_off"),
        F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("base_line"),
        F.sum("size").over(Window.partitionBy("file_name").orderBy("part")).alias("part_end"),
    )


def read_dump_lines(spark: SparkSession, paths: str | list[str], base_path: str | None = None) -> DataFrame:
    """Physical lines of raw files: file_name, line_no, byte_offset, line, line_end.

    A line ends at LF, CR or CRLF; the terminator is kept apart in
    ``line_end`` (``''`` for a final line without one).  Text is kept exactly,
    a byte order mark included.

    ``paths`` is a folder of dumps, stored whole or in parts, or a list of files.
    To read some of the dumps stored in parts, list their folders and give the
    folder above them as ``base_path``.
    """
    n_cr = F.length("value") - F.length(F.replace(F.col("value"), F.lit("\r"), F.lit("")))
    ends_cr = F.col("value").endswith("\r")
    scanned = _scan(spark, paths, base_path).select(
        "file_name",
        "part",
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("file_size"),
        "value",
        F.octet_length("value").cast("long").alias("nbytes"),
        ends_cr.alias("ends_cr"),
        (n_cr + 1 - ends_cr.cast("int")).cast("long").alias("nlines"),
    )
    local = scanned.drop("file_size").mapInPandas(_local_positions, _LOCAL_SCHEMA)
    starts_file = F.col("local_off") == 0
    rec_off = F.col("base_off") + F.col("local_off") + F.when(starts_file, 0).otherwise(F.col("mark"))
    marked = starts_file & (F.col("mark") > 0)
    # One small row for each file split, so the text itself stays where it was read.
    rec = local.join(F.broadcast(_bases(scanned)), ["file_name", "part", "block"]).select(
        "file_name",
        F.when(marked, F.concat(F.lit(BYTE_ORDER_MARK), "value")).otherwise(F.col("value")).alias("value"),
        "ends_cr",
        rec_off.alias("rec_off"),
        (F.col("base_line") + F.col("local_line")).alias("rec_line"),
        (rec_off + F.col("nbytes") + F.when(marked, MARK_BYTES).otherwise(0) < F.col("part_end")).alias("has_lf"),
    )
    pieces = F.split(F.col("value"), "\r", -1)
    pieces = F.when(F.col("ends_cr"), F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    # Byte offset of every piece within its record: earlier pieces plus their CRs.
    starts = F.aggregate(
        pieces,
        F.struct(F.array().cast("array<long>").alias("offs"), F.lit(0).cast("long").alias("pos")),
        lambda acc, p: F.struct(
            F.concat(acc["offs"], F.array(acc["pos"])).alias("offs"),
            (acc["pos"] + F.octet_length(p) + 1).cast("long").alias("pos"),
        ),
    )["offs"]
    lines = rec.select(
        "file_name",
        "rec_off",
        "rec_line",
        "has_lf",
        "ends_cr",
        F.posexplode(F.arrays_zip(pieces.alias("line"), starts.alias("off"))).alias("k", "p"),
        F.size(pieces).alias("n"),
    )
    last = F.col("k") == F.col("n") - 1
    line_end = (
        F.when(~last, F.lit("\r"))
        .when(F.col("has_lf") & F.col("ends_cr"), F.lit("\r\n"))
        .when(F.col("has_lf"), F.lit("\n"))
        .when(F.col("ends_cr"), F.lit("\r"))
        .otherwise(F.lit(""))
    )
    return lines.select(
        "file_name",
        (F.col("rec_line") + F.col("k") + 1).cast("long").alias("line_no"),
        (F.col("rec_off") + F.col("p.off")).cast("long").alias("byte_offset"),
        F.col("p.line").alias("line"),
        line_end.alias("line_end"),
    )


def write_dump_parts(lines: DataFrame, folder: str, part_bytes: int = PART_BYTES) -> None:
    """Write dumps from their lines (as ``read_dump_lines`` returns them) in parts, byte for byte.

    A part holds the lines that start within ``part_bytes`` bytes of a dump, so no task
    holds more than that and one line.  Parts are written by Spark's text sink, which ends every row with a
    separator: a part is one row, and its own last character is the separator.  That is a
    line feed but for parts that end in a lone CR or without a terminator; these few are
    written apart.
    """
    part = F.floor(F.col("byte_offset") / part_bytes).cast("long")
    lines = lines.select("file_name", part.alias("part"), "line_no", F.concat("line", "line_end").alias("text"))
    key = ["file_name", "part"]
    ends = lines.groupBy(*key).agg(F.max_by(F.right("text", F.lit(1)), "line_no").alias("end"))
    for (end,) in ends.select("end").distinct().collect():
        chosen = lines.join(ends.where(F.col("end") == end), key, "left_semi")
        ordered = F.array_sort(F.collect_list(F.struct("line_no", "text")))
        text = F.array_join(F.transform(ordered, lambda line: line["text"]), "")
        parts = chosen.groupBy(*key).agg(text.alias("text"))
        parts = parts.select(*key, F.left("text", F.length("text") - 1).alias("value"))
        parts.write.mode("append").option("lineSep", end).partitionBy(*key).text(folder)
