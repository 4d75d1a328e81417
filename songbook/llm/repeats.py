"""Remove long byte strings that occur more than once in the corpus.

Equal strings lie next to each other in sorted order, so repeats are found by
sorting suffixes.  They are sorted by their first 8 bytes, then by twice as many each
time, which compares whole numbers only and is exact.

Sorting every suffix of a corpus would move each byte hundreds of times.  Instead,
every string of the wanted length is filed under its smallest 64-byte piece (by
hash), and equal strings are filed alike:

* neighbouring strings with the same piece form a run, and runs are what moves;
* runs whose piece occurs once hold no repeats, and where all runs of a piece are
  equal, they hold only repeats;
* the others, mostly at the edges of copied passages, have their text fetched, and
  their suffixes are sorted together, piece by piece;
* where a piece has too much text for one task, such as a licence line in many
  surroundings, its strings are filed anew, by more of the text around the piece.  Strings
  that have the piece in a similar place share the text between the last one's start and
  the first one's end, and the narrower the choice of places, the longer that text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.llm.strings import PrefixHash, join_texts, mixed, text_slices
from songbook.llm.tables import documents, stored
from songbook.session import ship_package

LENGTH = 400
#: Pieces are long enough that two texts seldom share one by chance, but at most half a string.
PIECE = 64
#: Text of this many bytes is sorted together; strings filed with more are filed anew.
SORT_BYTES = 2_000_000
#: Size of the table that tells which texts a join needs; documents may share a bit.
MARK_BITS = 1 << 25

#: A run: the strings that start from ``first`` to ``last``, all filed under the piece ``place`` bytes after ``first``.
RUN = "doc_id long, text_hash long, first long, last long, piece long, place int, region long"
#: A region is the text of a run.  ``begin`` counts from the start of the region that a part was cut from.
PART = "piece long, region long, begin int, place int, part binary"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every window of ``width`` values, from block-wise running minima."""
    blocks = np.full(-(-len(values) // width) * width + width, np.iinfo(np.uint64).max)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _piece_bytes(length: int) -> int:
    return min(PIECE, length // 2)


def find_runs(length: int):
    """Task function: the runs of every text, as in ``RUN``."""
    piece = _piece_bytes(length)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            data, starts, lengths = join_texts(texts, b"")
            n = np.maximum(lengths - length + 1, 0)
            if not n.any():
                continue
            hashes = PrefixHash(data)
            at = np.arange(len(data) - piece + 1)
            pieces = mixed(hashes.of(at, at + piece)).view(np.uint64)
            rank = (pieces >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
            owner = np.repeat(np.arange(len(texts)), n)
            start = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + starts[owner]
            chosen = (_smallest(rank, length - piece + 1)[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
            new = np.ones(len(start), bool)
            new[1:] = (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(start)) - 1
            doc = owner[first]
            region = mixed(hashes.of(start[first], start[last] + length) + (last - first).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()).take(pa.array(doc)),
                    batch.column("text_hash").take(pa.array(doc)),
                    pa.array(start[first] - starts[doc]),
                    pa.array(start[last] - starts[doc]),
                    pa.array(pieces[chosen[first]].view(np.int64)),
                    pa.array((chosen[first] - start[first]).astype(np.int32)),
                    pa.array(region),
                ],
                names=[c.split()[0] for c in RUN.split(", ")],
            )

    return runs


def cut_regions(length: int):
    """Task function: the text of the runs listed with each document, as in ``PART``."""
    types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            rows = [
                (r["piece"], r["region"], 0, r["place"], text[r["first"] : r["last"] + length])
                for text, wanted in zip(texts, batch.column("wanted").to_pylist(), strict=True)
                for r in wanted
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                names=[c.split()[0] for c in PART.split(", ")],
            )

    return cut


class SuffixSorter:
    """Order of a byte string's suffixes by their first ``length`` bytes (8 at least).

    Suffixes are numbered in the order of their first 8 bytes.  Two such numbers side by
    side give the order by twice as many bytes, and so on: a few sorts of whole numbers,
    however often the text repeats.
    """

    def __init__(self, data: bytes, length: int):
        words = np.ndarray(len(data) + 1, ">u8", data + bytes(8), strides=(1,))
        self.rank = self._ranks(words.astype(np.uint64))
        width = 8
        while width < length:
            step = min(width, length - width)
            pairs = self.rank.astype(np.uint64) << np.uint64(32)
            pairs[:-step] |= self.rank[step:]
            self.rank = self._ranks(pairs)
            width += step

    @staticmethod
    def _ranks(keys: np.ndarray) -> np.ndarray:
        """Each key's place among the different keys, from 1 on."""
        order = np.argsort(keys)
        keys = keys[order]
        new = np.ones(len(keys), np.uint32)
        new[1:] = keys[1:] != keys[:-1]
        ranks = np.empty(len(keys), np.uint32)
        ranks[order] = np.cumsum(new, dtype=np.uint32)
        return ranks

    def sort(self, at: np.ndarray) -> np.ndarray:
        return at[np.argsort(self.rank[at], kind="stable")]

    def repeated(self, at: np.ndarray) -> np.ndarray:
        """The suffixes whose first ``length`` bytes occur at another one too."""
        at = self.sort(at)
        equal = np.flatnonzero(self.rank[at[1:]] == self.rank[at[:-1]])
        return np.unique(np.concatenate((at[equal], at[equal + 1])))


def sort_parts(length: int):
    """Task function: the repeated strings in parts that come sorted by ``filed``.

    Returns (piece, region, low, high): strings ``low`` to ``high`` of the region repeat.
    """

    def sort(origins: list[tuple[int, int, int]], parts: list[bytes]) -> pa.RecordBatch:
        data, starts, lengths = join_texts(parts, b"")
        n = lengths - length + 1
        owner = np.repeat(np.arange(len(parts)), n)
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + starts[owner]
        found = SuffixSorter(data.tobytes(), length).repeated(at)
        part = np.searchsorted(starts, found, "right") - 1
        new = np.ones(len(found), bool)
        new[1:] = (np.diff(found) != 1) | (part[1:] != part[:-1])
        low = np.flatnonzero(new)
        high = np.append(low[1:], len(found))[: len(low)] - 1
        piece, region, begin = np.array(origins, np.int64)[part[low]].T
        shift = begin - starts[part[low]]
        columns = piece, region, found[low] + shift, found[high] + shift
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["piece", "region", "low", "high"])

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        origins, parts, size, last = [], [], 0, None
        for batch in batches:
            for filed, *origin, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if filed != last and size > SORT_BYTES // 4:
                    yield sort(origins, parts)
                    origins, parts, size = [], [], 0
                if not origins or tuple(origin) != origins[-1]:
                    origins.append(tuple(origin))
                    parts.append(part)
                    size += len(part)
                last = filed
        if origins:
            yield sort(origins, parts)

    return marks


def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: each text without the bytes that its spans cover."""
    for batch, texts in text_slices(batches):
        rows = []
        for text, spans in zip(texts, batch.column("spans").to_pylist(), strict=True):
            kept, at, n_spans, end = [], 0, 0, -1
            for span in sorted(spans or [], key=lambda s: s["start"]):
                if span["start"] > end:
                    kept.append(text[at : span["start"]])
                    n_spans += 1
                end = at = max(end, span["end"])
            kept.append(text[at:])
            rows.append((len(text), n_spans, b"".join(kept)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64())]
            + [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.binary()))],
            names=["doc_id", "n_bytes", "n_spans", "kept"],
        )


def _refiled(parts: DataFrame, length: int) -> DataFrame:
    """Parts cut in two, each filed under the text that all its strings share.

    The piece lies from ``near`` to ``far`` bytes after the start of the strings filed
    together; this range is halved.  Equal strings have the piece in the same place, so
    they stay together.
    """
    middle = F.floor((F.col("near") + F.col("far")) / 2).cast("int")
    halves = F.array(
        F.struct(F.col("near").alias("near"), middle.alias("far")), F.struct((middle + 1).alias("near"), F.col("far").alias("far"))
    )
    cut = parts.select("piece", "region", "begin", "place", "part", F.inline(halves)).where("near <= far")
    low = F.greatest(F.col("place") - F.col("far"), F.lit(0))
    high = F.least(F.col("place") - F.col("near"), F.octet_length("part") - length)
    shared = F.substr("part", F.col("place") - F.col("near") + 1, length - F.col("far") + F.col("near"))
    return cut.where(low <= high).select(
        F.xxhash64("near", "far", shared).alias("filed"),
        "piece",
        "region",
        (F.col("begin") + low).alias("begin"),
        (F.col("place") - low).alias("place"),
        F.substr("part", low + 1, high - low + length).alias("part"),
        "near",
        "far",
    )


def _settled(parts: DataFrame, length: int) -> tuple[DataFrame, list[DataFrame]]:
    """File parts anew until what is filed together can be sorted in one task.

    Returns the parts to sort, and repeats found on the way: parts that occur as a whole
    more than once.  Parts filed alone hold no repeats.  A range of places of one byte
    leaves equal strings only, so this ends.
    """
    to_sort, repeats = None, []
    parts = parts.withColumns({"near": F.lit(0), "far": F.lit(length - _piece_bytes(length))})
    while True:
        refiled = stored(_refiled(parts, length), "refiled_parts")
        one = F.min(F.struct("piece", "region", "begin", "place", "near", "far")).alias("one")
        kinds = stored(refiled.groupBy("filed", "part").agg(F.count(F.lit(1)).alias("n"), one), "refiled_kinds")
        many = kinds.where("n > 1").select("filed", "part")
        last = F.col("begin") + F.octet_length("part") - length
        found = refiled.join(many, ["filed", "part"], "left_semi")
        repeats.append(found.select("piece", "region", F.col("begin").alias("low"), last.alias("high")))
        files = kinds.groupBy("filed").agg(
            F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"), F.sum(F.octet_length("part")).alias("size")
        )
        files = stored(files.where("kinds > 1 AND least = 1").select("filed", "size"), "refiled_sizes")
        open_parts = kinds.join(files, "filed").select("filed", "one.*", "part", "size")
        small = open_parts.where(F.col("size") <= SORT_BYTES).select("filed", "piece", "region", "begin", "part")
        to_sort = small if to_sort is None else to_sort.unionByName(small)
        if files.where(F.col("size") > SORT_BYTES).isEmpty():
            return to_sort, repeats
        parts = open_parts.where(F.col("size") > SORT_BYTES)


def _needed(texts: DataFrame, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts that may be among the ``listed`` (id, hash), and all others, which surely are not.

    Most texts hold no repeats.  Told apart by a bit each, they need not be moved to meet
    a list that leaves them out.
    """

    def slot(*names: str) -> Column:
        return F.pmod(F.xxhash64(*names), F.lit(MARK_BITS))

    bit = F.expr("shiftleft(1L, cast(slot % 64 AS int))")
    marks = listed.select(slot("id", "hash").alias("slot")).select(F.expr("slot div 64").alias("at"), bit.alias("bits"))
    blank = listed.sparkSession.range(MARK_BITS // 64).select(F.col("id").alias("at"), F.lit(0).cast("long").alias("bits"))
    table = marks.unionByName(blank).groupBy("at").agg(F.bit_or("bits").alias("bits"))
    table = table.agg(F.sort_array(F.collect_list(F.struct("at", "bits"))).getField("bits")).scalar()
    own = slot("doc_id", "text_hash")
    bits = F.get(table, F.floor(own / 64).cast("int"))
    needed = F.getbit(bits, (own % 64).cast("int")) == 1
    return texts.where(needed), texts.where(~needed)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts elsewhere.

    Elsewhere means another document or another place in the same one; strings
    never cross documents and are judged on the input.  Returns doc_id, ``n_bytes``,
    ``n_spans`` (runs removed) and ``kept``, the bytes left (a cut may fall inside a
    character).

    A NULL text counts as empty.  Rows that repeat another row are copies of it
    and lose everything that is long enough.  Every row gives one row.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    runs = stored(texts.mapInArrow(find_runs(length), RUN), "text_runs")
    pieces = (
        runs.groupBy("piece")
        .agg(F.count(F.lit(1)).alias("n"), F.min("region").alias("one"), F.max("region").alias("other"))
        .where("n > 1")
        .select("piece", (F.col("one") != F.col("other")).alias("mixed"))
    )
    # Most pieces occur once, and what is filed under them goes no further.
    runs = stored(runs.join(pieces, "piece"), "repeated_pieces")
    mixed_runs = runs.where("mixed")
    regions = mixed_runs.groupBy("piece", "region").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "text_hash", "first", "last", "place")).alias("example")
    )
    regions = stored(regions, "text_regions")
    size = F.sum(F.col("example.last") - F.col("example.first") + length)
    mixed_pieces = stored(
        regions.groupBy("piece")
        .agg(F.min("n").alias("least"), size.alias("size"))
        .where("least = 1")
        .select("piece", (F.col("size") > SORT_BYTES).alias("large")),
        "mixed_pieces",
    )
    same_text = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))

    def parts_of(pieces: DataFrame) -> DataFrame:
        wanted = (
            regions.join(pieces.select("piece"), "piece")
            .groupBy(F.col("example.doc_id").alias("id"), F.col("example.text_hash").alias("hash"))
            .agg(F.collect_list(F.struct("piece", "region", "example.first", "example.last", "example.place")).alias("wanted"))
        )
        wanted = stored(wanted, "wanted_regions")
        return _needed(texts, wanted)[0].join(wanted, same_text).select("text", "wanted").mapInArrow(cut_regions(length), PART)

    to_sort = parts_of(mixed_pieces.where(~F.col("large"))).select(F.col("piece").alias("filed"), "piece", "region", "begin", "part")
    repeats = []
    large = mixed_pieces.where("large")
    if not large.isEmpty():
        more, repeats = _settled(parts_of(large), length)
        to_sort = to_sort.unionByName(more)
    edges = (
        to_sort.repartition("filed")
        .sortWithinPartitions("filed", "piece", "region", "begin")
        .mapInArrow(sort_parts(length), "piece long, region long, low long, high long")
    )
    for found in repeats:
        edges = edges.unionByName(found)
    whole = regions.where(F.col("n") > 1).select(
        "piece", "region", F.lit(0).cast("long").alias("low"), (F.col("example.last") - F.col("example.first")).alias("high")
    )
    single = regions.where(F.col("n") == 1).select("piece", "region")
    marks = whole.unionByName(edges.join(single, ["piece", "region"], "left_semi"))
    covered = mixed_runs.join(marks, ["piece", "region"]).select(
        "doc_id", "text_hash", (F.col("first") + F.col("low")).alias("start"), (F.col("first") + F.col("high") + length).alias("end")
    )
    copied = runs.where("NOT mixed").select(
        "doc_id", "text_hash", F.col("first").alias("start"), (F.col("last") + length).alias("end")
    )
    spans = (
        covered.unionByName(copied)
        .groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    spans = stored(spans, "repeated_spans")
    held, whole_texts = _needed(texts, spans)
    return (
        held.join(spans, same_text, "left")
        .select("doc_id", "text", "spans")
        .unionByName(whole_texts.select("doc_id", "text"), allowMissingColumns=True)
        .mapInArrow(remove_spans, "doc_id long, n_bytes long, n_spans long, kept binary")
    )


def repeat_removal_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeat removal takes from each document, and a digest of the rest."""
    out = remove_repeats(documents(spark, data_dir))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return out.select("doc_id", "n_bytes", removed.alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
