"""Pack tokenised documents into training windows with the sum-of-squares rule.

Windows arrive at many fill levels.  A level array counts the open windows at
each level, and a document goes where the sum of the squared counts grows least.
That keeps the levels varied, so a good fit for the next document is likely to
be open.  Documents may be cut, which removes the usual waste at both ends:

* a document's full windows are cut off first, and only its rest is placed;
* a window that lacks only a few tokens takes them from the next document;
* windows still open at the end are poured together, so that each task leaves at
  most one window unfilled.  That one is padded to a power of two.

Each Spark partition packs its own documents in one pass and holds only open
windows in memory.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from songbook.llm.tables import documents
from songbook.session import ship_package

WINDOW = 4096
END_ID = 2
ID_BYTES = 4
VOCABULARY = "word_bpe_49k.json"
#: Words kept in a worker's token cache before it starts afresh.
CACHED_WORDS = 2_000_000

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
    "offset long, sequence_length long"
)

#: Letters whose composed form and lower case are single letters of the same range.
_LETTERS = "[A-Za-zÀ-ÖØ-Þà-öø-þ]+"
_PLAIN = re.compile(_LETTERS)
#: Letters, then marks.  No apostrophe: some endings, like 've, are split off whole.
_MARKED = re.compile(rf"({_LETTERS})([!-&(-/:-@\[-`{{-~]+)")


class WordIds(dict):
    """Token ids of space-separated words, as little-endian 32-bit bytes.

    The vocabulary drops white space and never joins words, so a text's ids are
    its words' ids in a row.  Words of Latin letters need no normalising and no
    splitting and go straight to the vocabulary's model.  Marks after a word are
    always split off, so such a word's ids are those of its two parts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {code: spell(chr(code))[0][0] for code in range(0xE0, 0xFF)}

    def __missing__(self, word: str) -> bytes:
        if _PLAIN.fullmatch(word):
            out = self._packed([t.id for t in self.model.tokenize(word.lower().translate(self.spelling))])
        elif marked := _MARKED.fullmatch(word):
            out = self[marked[1]] + self[marked[2]]
        else:
            out = self._packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = out
        return out

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def word_ids(path: str) -> WordIds:
    return WordIds(path)


class Packer:
    """Open windows by fill level; finished windows come out as lists of pieces."""

    def __init__(self, window: int, top_up: int, max_open: int):
        self.window, self.top_up, self.max_open = window, top_up, max_open
        self.counts = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[list]] = {}

    def add(self, doc: int, ids: bytes) -> Iterator[list]:
        """Place one document; a piece is (doc, start, ids, doc_tokens)."""
        total, start = len(ids) // ID_BYTES, 0

        def cut(n: int) -> tuple:
            nonlocal start
            start += n
            return doc, start - n, ids[(start - n) * ID_BYTES : start * ID_BYTES], total

        while total - start >= self.window:
            yield [cut(self.window)]
        nearly = np.flatnonzero(self.counts[self.window - self.top_up :])
        for level in nearly + self.window - self.top_up:
            while self.counts[level] and total - start >= self.window - level:
                yield [*self._take(int(level)), cut(self.window - int(level))]
        if start < total:
            size = total - start
            level = self._best_level(size)
            pieces = [*(self._take(level) if level else ()), cut(size)]
            if level + size == self.window:
                yield pieces
            else:
                self._keep(level + size, pieces)
        if self.counts.sum() > self.max_open:
            yield from self.pour()

    def _best_level(self, size: int) -> int:
        """The level whose move to level + size adds least to the squares' sum."""
        now, then = self.counts[: self.window - size + 1], self.counts[size:]
        growth = 2 * (then - now) + 2
        growth[-1] = 1 - 2 * now[-1]
        growth[now == 0] = np.iinfo(np.int64).max
        growth[0] = 2 * then[0] + 1
        return len(growth) - 1 - int(np.argmin(growth[::-1]))

    def _take(self, level: int) -> list:
        self.counts[level] -= 1
        return self.open[level].pop()

    def _keep(self, level: int, pieces: list) -> None:
        self.counts[level] += 1
        self.open.setdefault(level, []).append(pieces)

    def pour(self) -> Iterator[list]:
        """Fill the open windows from each other, fullest first; keep the last rest."""
        left = [p for level in sorted(self.open, reverse=True) for pieces in self.open[level] for p in pieces]
        self.open, self.counts[:] = {}, 0
        pieces, fill = [], 0
        for doc, start, ids, total in left:
            while ids:
                part, ids = ids[: (self.window - fill) * ID_BYTES], ids[(self.window - fill) * ID_BYTES :]
                pieces.append((doc, start, part, total))
                start, fill = start + len(part) // ID_BYTES, fill + len(part) // ID_BYTES
                if fill == self.window:
                    yield pieces
                    pieces, fill = [], 0
        if pieces:
            self._keep(fill, pieces)

    def finish(self) -> Iterator[list]:
        yield from self.pour()
        yield from (pieces for windows in self.open.values() for pieces in windows)


def _piece_rows(windows: Iterator[list], window: int, first_id: int) -> Iterator[tuple]:
    for sequence, pieces in enumerate(windows, first_id):
        offset, fill = 0, sum(len(p[2]) for p in pieces) // ID_BYTES
        padded = window if fill > window // 2 else 1 << (fill - 1).bit_length()
        for doc, start, ids, total in pieces:
            n = len(ids) // ID_BYTES
            yield doc, start, n, zlib.crc32(ids), total, sequence, offset, padded
            offset += n


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = WINDOW,
    top_up: int = 64,
    max_open: int = 1024,
) -> DataFrame:
    """Cut and pack every document; one row per piece.

    Each text is tokenised without special tokens and ends with id 2.
    Returns doc_id, ``start`` and ``length`` of the piece in its document's ids,
    their CRC-32, ``doc_tokens``, and the piece's window (``sequence_id``, ``offset``
    in it and the window's padded ``sequence_length``).  Every id is in exactly
    one piece and a window's pieces leave no gap.

    A NULL or empty text is the end id alone.  Rows with repeated or NULL ids
    are packed like any others.  An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    arrow_type = pa.schema([(c.split()[0], pa.int64()) for c in PIECES.split(", ")])
    end = np.array([END_ID], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = word_ids(tokenizer_file), Packer(window, top_up, max_open)

        def windows() -> Iterator[list]:
            for batch in batches:
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    yield from packer.add(doc, words.encode(text or "") + end)
            yield from packer.finish()

        rows, first = [], TaskContext.get().partitionId() << 36
        for row in _piece_rows(windows(), window, first):
            rows.append(row)
            if len(rows) == 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=arrow_type)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=arrow_type)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents; the vocabulary folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(documents(spark, data_dir), os.path.join(folder, VOCABULARY))
