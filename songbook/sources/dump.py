"""Raw CSV dump ingest: physical lines to records to song fields, in parallel.

A dump file is a sequence of physical lines; a CSV record may span many of
them when a quoted field holds line breaks.  Whether a line starts a new
record depends on the quote state left by every line before it, so a
per-partition state machine is only right with one partition.  Here the
state is computed with a parallel prefix scan instead:

1. Each line gets a transition on the state "inside quotes" (0 = outside,
   1 = inside): ``s' = (a AND s) XOR b``.  ``a = 1, b = 0`` keeps the state,
   ``a = 1, b = 1`` flips it and ``a = 0`` sets it to ``b``.  These compose,
   so any run of lines is again such a transition.
2. Lines are grouped in fixed chunks of consecutive line numbers.  One
   window pass per chunk (ordered by line number) gives every line's state
   relative to the chunk's start state, for both possible start states, and
   running counts of record starts.
3. A chunk table (one small row per chunk) is scanned per file to get each
   chunk's true start state and the number of records before it.
4. Lines join their chunk row; records are assembled inside the chunk
   partitions with no new shuffle.  Only the pieces of records that cross a
   chunk boundary are shuffled again, by (file, record), and merged.

No task ever holds more than one chunk of lines, and the text is shuffled
once, however the files are split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songbook.functions.text import strip_ascii
from songbook.operators.once import computed_once

DEFAULT_CHUNK_LINES = 65536

# One CSV field as a strict record parser reads it: a quoted field
# (doubled quotes inside, optional spaces or tabs after the closing quote)
# or an unquoted field that runs to the next comma or line feed.
FIELD_RE = r'(?:"[^"]*+")++[ \t]*+|(?!")[^,\n]*+'
# The well-formed prefix of a record: fields up to the first LF outside quotes.
RECORD_PREFIX_RE = r"\A((?:%s)(?:,(?:%s))*+)(?:\n|\z)" % (FIELD_RE, FIELD_RE)
LEADING_FIELDS_RE = r"\A((?:(?:%s),)*+)" % FIELD_RE
CLOSED_QUOTE_RE = r'\A(?:"[^"]*+")++(?!")'

# CSV as a dump file holds it: a record ends at a line break outside quotes.
# A quoted field may be followed by junk (a malformed record) that starts
# with anything but '"'; junk and unquoted fields take '"' literally.  A '"'
# right after the doubled-quote pairs means the field is still open.
_JUNK = r'(?:[^,"][^,]*+)?'
_Q_LINE = r'(?:"[^"]*+")++' + _JUNK
_U_LINE = r'(?!")[^,]*+'
# A line that, started outside quotes, ends outside quotes.
CSV_LINE_FROM_OUT_RE = r"\A(?:%s|%s)(?:,(?:%s|%s))*+\z" % (_Q_LINE, _U_LINE, _Q_LINE, _U_LINE)
# A line that, started inside a quoted field, ends outside quotes.
CSV_LINE_FROM_IN_RE = r'\A[^"]*+"(?:"[^"]*+")*+%s(?:,(?:%s|%s))*+\z' % (_JUNK, _Q_LINE, _U_LINE)
# A whole, well-formed CSV record (line breaks only inside quotes).
CSV_FIELD_RE = r'(?:"[^"]*+")++[ \t]*+|(?!")[^,]*+'
CSV_RECORD_RE = r"\A(?:%s)(?:,(?:%s))*+\z" % (CSV_FIELD_RE, CSV_FIELD_RE)

SONG_FIELDS = [
    "title",
    "genre",
    "main_artist",
    "release_year",
    "views",
    "features",
    "lyrics",
    "source_id",
    "language",
]


# ---------------------------------------------------------------------------
# Line transitions
# ---------------------------------------------------------------------------


def quote_parity_transitions(lines: DataFrame) -> DataFrame:
    """Flip the state on every line with an odd number of '"' characters."""
    quotes = F.length("line") - F.length(F.replace(F.col("line"), F.lit('"'), F.lit("")))
    return lines.withColumn("_a", F.lit(1)).withColumn("_b", (quotes % 2).cast("int"))


def csv_transitions(lines: DataFrame) -> DataFrame:
    """Transitions of a CSV parser over each line, from both start states."""
    from_out = F.when(F.col("line").rlike(CSV_LINE_FROM_OUT_RE), 0).otherwise(1)
    from_in = F.when(F.col("line").rlike(CSV_LINE_FROM_IN_RE), 0).otherwise(1)
    return (
        lines.withColumn("_o", from_out)
        .withColumn("_i", from_in)
        .withColumn("_a", (F.col("_o") != F.col("_i")).cast("int"))
        .withColumn("_b", F.col("_o"))
        .drop("_o", "_i")
    )


# ---------------------------------------------------------------------------
# Two-level prefix scan
# ---------------------------------------------------------------------------


def _xor(x: Column, y: Column) -> Column:
    return ((x + y) % 2).cast("int")


def _states(df: DataFrame, part: list[str], order: str) -> DataFrame:
    """State before each row relative to start state 0 and 1 (``_s0``, ``_s1``).

    Rows carry transitions ``_a``/``_b``; the scan runs within ``part`` in
    ``order``.
    """
    w_incl = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    w_excl = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_x", ((F.sum("_b").over(w_incl) - F.col("_b")) % 2).cast("int"))
    df = df.withColumn(
        "_xj", F.last(F.when(F.col("_a") == 0, F.col("_x")), ignorenulls=True).over(w_excl)
    )
    reset = F.col("_xj").isNotNull()
    df = df.withColumn("_s0", F.when(reset, _xor(F.col("_x"), F.col("_xj"))).otherwise(F.col("_x")))
    df = df.withColumn("_s1", F.when(reset, _xor(F.col("_x"), F.col("_xj"))).otherwise(1 - F.col("_x")))
    return df.drop("_x", "_xj")


def _after(s: Column) -> Column:
    return F.when(F.col("_a") == 1, _xor(s, F.col("_b"))).otherwise(F.col("_b"))


def scan_lines(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Give every line its quote state, its record number and its chunk facts.

    Input: ``file_name``, ``line_no`` and transitions ``_a``, ``_b``.
    Output adds ``_chunk``, ``state`` (before the line), ``record_no``
    (1-based count of record starts so far in the file), the chunk's start
    state ``_cs``, record base ``_base``, starts ``_starts`` and end state
    ``_ce``, and per file the number of records ``_file_records`` and the
    end state ``_file_end``.
    """
    part = ["file_name", "_chunk"]
    df = lines.withColumn("_chunk", F.floor((F.col("line_no") - 1) / F.lit(chunk_lines)).cast("long"))
    df = _states(df, part, "line_no")
    w = Window.partitionBy(*part).orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    df = (
        df.withColumn("_c0", F.sum((F.col("_s0") == 0).cast("long")).over(w))
        .withColumn("_c1", F.sum((F.col("_s1") == 0).cast("long")).over(w))
        .withColumn("_e0", _after(F.col("_s0")))
        .withColumn("_e1", _after(F.col("_s1")))
    )

    chunks = df.groupBy(*part).agg(
        F.max_by("_e0", "line_no").alias("_e0"),
        F.max_by("_e1", "line_no").alias("_e1"),
        F.max_by("_c0", "line_no").alias("_t0"),
        F.max_by("_c1", "line_no").alias("_t1"),
    )
    chunks = chunks.withColumn("_a", (F.col("_e0") != F.col("_e1")).cast("int")).withColumn(
        "_b", F.col("_e0")
    )
    chunks = _states(chunks, ["file_name"], "_chunk")
    cs = F.col("_s0")  # a file starts outside quotes
    w_file = Window.partitionBy("file_name").orderBy("_chunk")
    chunks = (
        chunks.withColumn("_cs", cs)
        .withColumn("_starts", F.when(cs == 0, F.col("_t0")).otherwise(F.col("_t1")))
        .withColumn("_ce", F.when(cs == 0, F.col("_e0")).otherwise(F.col("_e1")))
        .withColumn(
            "_base",
            F.coalesce(
                F.sum("_starts").over(w_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ).cast("long"),
        )
    )
    w_all = Window.partitionBy("file_name")
    chunks = chunks.withColumn("_file_records", F.max(F.col("_base") + F.col("_starts")).over(w_all))
    chunks = chunks.withColumn("_file_end", F.max_by("_ce", "_chunk").over(w_all))
    chunks = chunks.select(
        *part, "_cs", "_starts", "_ce", "_base", "_file_records", "_file_end"
    )

    joined = df.drop("_a", "_b").join(chunks, part)
    zero = F.col("_cs") == 0
    return (
        joined.withColumn("state", F.when(zero, F.col("_s0")).otherwise(F.col("_s1")))
        .withColumn(
            "record_no",
            (F.col("_base") + F.when(zero, F.col("_c0")).otherwise(F.col("_c1"))).cast("long"),
        )
        .drop("_s0", "_s1", "_c0", "_c1", "_e0", "_e1")
    )


def _in_open_tail() -> Column:
    """Whether a scanned line belongs to a record still open at the end of its file."""
    return (F.col("_file_end") == 1) & (F.col("record_no") == F.col("_file_records"))


def closed_lines(scanned: DataFrame) -> DataFrame:
    """Scanned lines without those of a record still open at the end of its file.

    Such a record can be most of a file, so whoever has no use for it drops its
    lines here, before they are joined.
    """
    return scanned.where(~_in_open_tail())


def assemble(
    scanned: DataFrame, text: Column, sep: str, keep: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Join the lines of every record in line order.

    Pieces of a record inside one chunk are joined where the chunk's lines
    already are; only pieces of records crossing a chunk boundary move again.
    Returns ``file_name``, ``record_no``, ``first_line_no``, ``text`` and
    ``open_at_end`` (the record is a buffer still open at the end of its file).

    The result is lazy, and each use of it scans and joins the lines again.  ``keep``
    stores a table and returns it as stored; give it when records are used repeatedly.
    """
    crossing = (
        ((F.col("_cs") == 1) & (F.col("record_no") == F.col("_base")))
        | ((F.col("_ce") == 1) & (F.col("record_no") == F.col("_base") + F.col("_starts")))
    )
    pieces = (
        scanned.withColumn("_t", text)
        .withColumn("_cross", crossing)
        .withColumn("_open", _in_open_tail())
        .groupBy("file_name", "_chunk", "record_no")
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.array_sort(F.collect_list(F.struct("line_no", "_t"))).alias("_parts"),
            F.max("_cross").alias("_cross"),
            F.max("_open").alias("open_at_end"),
        )
        .withColumn("text", F.array_join(F.transform("_parts", lambda p: p["_t"]), sep))
        .drop("_parts")
    )
    if keep:
        pieces = keep(pieces)
    whole = pieces.where(~F.col("_cross")).select(
        "file_name", "record_no", "first_line_no", "text", "open_at_end"
    )
    merged = (
        pieces.where(F.col("_cross"))
        .groupBy("file_name", "record_no")
        .agg(
            F.min("first_line_no").alias("first_line_no"),
            F.array_sort(F.collect_list(F.struct("first_line_no", "text"))).alias("_parts"),
            F.max("open_at_end").alias("open_at_end"),
        )
        .withColumn("text", F.array_join(F.transform("_parts", lambda p: p["text"]), sep))
        .select("file_name", "record_no", "first_line_no", "text", "open_at_end")
    )
    return whole.unionByName(merged)


# ---------------------------------------------------------------------------
# Quote-balanced records: lines merged until their quotes balance
# ---------------------------------------------------------------------------


def quote_balanced_records(
    lines: DataFrame,
    chunk_lines: int = DEFAULT_CHUNK_LINES,
    with_tail: bool = True,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Lines joined with LF until their '"' count is even, then stripped.

    Includes the buffer left open at the end of a file, flagged
    ``open_at_end``; callers that follow the merger exactly leave it out.
    ``keep`` is that of ``assemble`` and also stores the lines, which the scan reads twice.
    """
    marked = quote_parity_transitions(lines.select("file_name", "line_no", "line"))
    scanned = scan_lines(keep(marked) if keep else marked, chunk_lines)
    records = assemble(scanned if with_tail else closed_lines(scanned), F.col("line"), "\n", keep)
    records = computed_once(records, record=strip_ascii(F.concat(F.col("text"), F.lit("\n"))))
    return records.select("file_name", "record_no", "first_line_no", "record", "open_at_end")


def reassemble_records(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Emitted records per file: (file_name, record_no, first_line_no, record)."""
    records = quote_balanced_records(lines, chunk_lines, with_tail=False)
    return records.select("file_name", "record_no", "first_line_no", "record")


def _unquote(field: Column) -> Column:
    """Value of one CSV field: quoted fields lose their quotes and padding."""
    inner = F.regexp_extract(field, r'(?s)\A"(.*)"[ \t]*\z', 1)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _fields(prefix: Column, field_re: str) -> Column:
    """The fields of a well-formed record prefix, in order."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), prefix), F.lit(",(%s)" % field_re), 1)
    return F.transform(raw, _unquote)


def _song_columns(fields: Column, empty_as_null: bool) -> list[Column]:
    out = []
    for i, name in enumerate(SONG_FIELDS):
        v = F.get(fields, i)
        if empty_as_null:
            v = F.when(v != "", v)
        out.append(v.alias(name))
    return out


def records_to_songs(records: DataFrame) -> DataFrame:
    """Song fields of records that parse; empty and unparsable records dropped.

    Only the part of a record before its first LF outside quotes is read.
    """
    valid = (F.col("record") != "") & F.col("record").rlike(RECORD_PREFIX_RE)
    prefix = F.regexp_extract("record", RECORD_PREFIX_RE, 1)
    parsed = computed_once(records, _ok=valid, _f=F.when(valid, _fields(prefix, FIELD_RE)))
    parsed = parsed.where(F.col("_ok"))
    return parsed.select(
        "file_name",
        "first_line_no",
        F.size("_f").cast("int").alias("width"),
        *_song_columns(F.col("_f"), empty_as_null=False),
    )


def reject_reason(record: Column, open_at_end: Column, min_width: int = 7) -> Column:
    """Why a record cannot become a song, or NULL when it can."""
    rest = F.substr(record, F.length(F.regexp_extract(record, LEADING_FIELDS_RE, 1)) + 1)
    valid = record.rlike(RECORD_PREFIX_RE)
    prefix = F.regexp_extract(record, RECORD_PREFIX_RE, 1)
    width = F.size(F.regexp_extract_all(F.concat(F.lit(","), prefix), F.lit(",(%s)" % FIELD_RE), 1))
    return (
        F.when(open_at_end, F.lit("unterminated"))
        .when(record == "", F.lit("empty"))
        .when(~valid & rest.rlike(CLOSED_QUOTE_RE), F.lit("text_after_quote"))
        .when(~valid, F.lit("open_quote"))
        .when(width < min_width, F.lit("short"))
    )


def rejected_records(records_with_tail: DataFrame, min_width: int = 7) -> DataFrame:
    """Records that cannot become songs, with the first reason that applies."""
    reason = reject_reason(F.col("record"), F.col("open_at_end"), min_width)
    return (
        records_with_tail.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("file_name", "first_line_no", "record", "reason")
    )


# ---------------------------------------------------------------------------
# Multi-line CSV read of whole dump files
# ---------------------------------------------------------------------------


def parse_csv_lines(
    lines: DataFrame,
    chunk_lines: int = DEFAULT_CHUNK_LINES,
    positions: bool = False,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read dump lines as multi-line quoted CSV, keeping line breaks exactly.

    Input: ``file_name``, ``line_no``, ``line``, ``line_end``.  Returns the
    well-formed records as song columns (empty fields NULL) and the malformed
    ones (file, first line, record text, reason) to set aside.  An unterminated
    record runs to the end of its file, last line break included.  With
    ``positions``, songs also carry their ``first_line_no``.  With ``keep``, as in
    ``quote_balanced_records``, both results are read from the same stored records.
    """
    marked = csv_transitions(lines.select("file_name", "line_no", "line", "line_end"))
    scanned = scan_lines(keep(marked) if keep else marked, chunk_lines)

    def joined(scanned: DataFrame) -> DataFrame:
        return assemble(scanned, F.concat(F.col("line"), F.col("line_end")), "", keep)

    def parsed(records: DataFrame) -> DataFrame:
        text = F.regexp_replace(F.col("text"), r"(?:\r\n|\n|\r)\z", "")
        # Blank lines outside quotes are empty records, which CSV skips.
        records = computed_once(records, record=text).where(F.col("record") != "")
        return computed_once(records, _well_formed=F.col("record").rlike(CSV_RECORD_RE))

    if keep:
        every = joined(scanned)
        closed = every.where(~F.col("open_at_end"))
    else:
        closed, every = joined(closed_lines(scanned)), joined(scanned)
    good = parsed(closed).where("_well_formed")
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("record")), F.lit(",(%s)" % CSV_FIELD_RE), 1)
    good = computed_once(good, _f=F.transform(fields, _unquote)).select(
        "file_name",
        *(["first_line_no"] if positions else []),
        *_song_columns(F.col("_f"), empty_as_null=True),
        F.size("_f").cast("int").alias("width"),
    )
    bad = parsed(every).where(F.col("open_at_end") | ~F.col("_well_formed")).select(
        "file_name",
        "first_line_no",
        F.when(F.col("open_at_end"), F.col("text")).otherwise(F.col("record")).alias("record"),
        F.when(F.col("open_at_end"), F.lit("unterminated")).otherwise(F.lit("text_after_quote")).alias("reason"),
    )
    return good, bad
