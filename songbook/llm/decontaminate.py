"""Find benchmark items in documents, even when they were edited.

A random walk over a text (the CGK embedding) turns a small edit distance into
a small Hamming distance: each step copies the current character, and a random
bit chosen by step and character says whether to move on.  After an edit, both
walks soon fall into step again.  Sampling a few positions of the walk then gives
keys that edited copies are likely to share, and several samples raise the recall.

Documents are probed at regular distances and items at every offset.  Walks
never leave a window that fits into the item, and shorter items have smaller
windows and denser probes, so every exact copy of an item shares a probe with it,
wherever it lies.  A shared key names an alignment, and an item-sized window there
is verified by its exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.llm.strings import join_texts, text_slices
from songbook.llm.tables import benchmark, documents
from songbook.session import ship_package

WALKS = 2
SAMPLES = 8
FILTER_BITS = 24
#: Items indexed at a time; more items take more passes.
ITEM_BLOCK = 5000
#: Probes of documents looked up at a time.
PROBE_BLOCK = 1 << 17


@dataclass(frozen=True)
class Probing:
    """Walks of ``steps`` steps within ``width`` bytes, from every ``stride`` bytes of a document."""

    width: int
    stride: int
    steps: int
    sampled: int

    @property
    def shortest(self) -> int:
        """Bytes from which on an item holds a whole window wherever a document is probed."""
        return self.width + self.stride - 1


#: Widest first; an item is probed in the first way that it is long enough for.
PROBINGS = [
    Probing(44, 16, 64, 16),
    Probing(32, 8, 48, 12),
    Probing(24, 4, 36, 10),
    Probing(16, 2, 24, 10),
    Probing(12, 1, 18, 12),
    Probing(8, 1, 12, 11),
    Probing(4, 1, 6, 6),
    Probing(1, 1, 1, 1),
]
GAP = bytes(max(p.steps for p in PROBINGS))


def _random_walks(steps: int, sampled: int) -> tuple[np.ndarray, list[np.ndarray]]:
    rng = np.random.default_rng(20)
    moves = rng.integers(0, 2, (WALKS, steps, 256))
    picked = [np.array([rng.permutation(steps) < sampled for _ in range(SAMPLES)]) for _ in range(WALKS)]
    return moves, picked


def walk_keys(data: np.ndarray, starts: np.ndarray, probing: Probing) -> np.ndarray:
    """One row of keys per walk and sample, for the walks from each start.

    ``data`` must go on for ``probing.steps`` bytes after the last start.
    """
    moves, picked = _random_walks(probing.steps, probing.sampled)
    keys = np.zeros((WALKS * SAMPLES, len(starts)), np.uint64)
    for walk in range(WALKS):
        at = starts.copy()
        for step in range(probing.steps):
            char = data[at]
            if step >= probing.width:
                char[at - starts >= probing.width] = 0
            for sample in np.flatnonzero(picked[walk][:, step]):
                row = keys[walk * SAMPLES + sample]
                row *= np.uint64(0x9E3779B97F4A7C15)
                row += char
            at += moves[walk, step][char]
    order = np.arange(1, len(keys) + 1, dtype=np.uint64)[:, None]
    keys = (keys + order) * np.uint64(0xD6E8FEB86659FD93)
    return (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


class ItemIndex:
    """Sorted keys of the probes of items (item_id, lower-cased text), with the item and offset of each."""

    def __init__(self, items: list[tuple[int, str]], probing: Probing):
        self.items, self.probing = items, probing
        data, starts, lengths = join_texts([t.encode() for _, t in items], GAP)
        probes = lengths - probing.width + 1
        owner = np.repeat(np.arange(len(items)), probes)
        offset = np.arange(probes.sum()) - np.repeat(np.cumsum(probes) - probes, probes)
        keys = walk_keys(data, starts[owner] + offset, probing)
        order = np.argsort(keys.ravel(), kind="stable")
        self.keys = keys.ravel()[order]
        self.owner, self.offset = np.tile(owner, len(keys))[order], np.tile(offset, len(keys))[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.keys >> np.uint64(64 - FILTER_BITS)] = True

    def alignments(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(probe number, item number, where the item would begin in data) for all shared keys."""
        keys = walk_keys(data, starts, self.probing)
        row, probe = np.nonzero(self.filter[keys >> np.uint64(64 - FILTER_BITS)])
        wanted = keys[row, probe]
        low, high = np.searchsorted(self.keys, wanted), np.searchsorted(self.keys, wanted, "right")
        n = high - low
        entry = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        probe = np.repeat(probe, n)
        return probe, self.owner[entry], starts[probe] - self.offset[entry]


def index_items(items: list[tuple[int, str]]) -> list[ItemIndex]:
    """One index for each way of probing that the items' lengths ask for."""
    ways: dict[Probing, list[tuple[int, str]]] = {}
    for item_id, text in items:
        if text:
            text = text.lower()
            probing = next(p for p in PROBINGS if len(text.encode()) >= p.shortest)
            ways.setdefault(probing, []).append((item_id, text))
    return [ItemIndex(held, probing) for probing, held in ways.items()]


def edit_distance_within(pattern: str, text: str) -> int:
    """Fewest edits that turn ``pattern`` into some substring of ``text``.

    Each bit of the integers holds one row of the distance table (Myers).
    """
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    up, down, score = full, 0, len(pattern)
    best = score
    for c in text:
        same = where.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | ~(diagonal | up) & full, up & diagonal
        score += bool(right_up & top) - bool(right_down & top)
        best = min(best, score)
        right_up, right_down = right_up << 1, right_down << 1
        up, down = (right_down | ~(diagonal | right_up)) & full, right_up & diagonal & full
    return best


def find_items(docs: DataFrame, items: DataFrame, max_edits: float = 0.2) -> DataFrame:
    """(doc_id, item_id, distance) for each document and item found in it.

    An item is found where at most ``max_edits`` of its characters must be
    edited to match a part of the text; ``distance`` is the fewest edits among the
    alignments found.  A-Z and other letters are compared in lower case.  Exact
    copies are always found.  Copies whose edits leave no key in common may be
    missed: long items that differ by up to a tenth are found in well over nine cases
    out of ten, items of less than a hundred bytes in about three out of four.

    NULL or empty texts and items match nothing.  Repeated document rows give
    repeated results; repeated items count once.  ``items`` (item_id, text) is a
    query set: it is read in blocks, and every block meets all documents.
    """
    ship_package(docs.sparkSession)
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("distance", pa.int64())])
    queries = items.where(F.col("text") != "").select("item_id", "text").distinct().orderBy("item_id", "text")
    results = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, distance long")
    block: list[tuple[int, str]] = []

    def search(block: list[tuple[int, str]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(index_items(block))

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, texts in text_slices(batches):
                texts = [t.decode().lower().encode() for t in texts]
                rows = [row for index in shared.value for row in _matches(index, texts, max_edits)]
                ids = batch.column("doc_id").to_pylist()
                columns = zip(*[(ids[d], i, n) for d, i, n in rows]) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)

        return docs.select("doc_id", "text").mapInArrow(found, "doc_id long, item_id long, distance long")

    found_in = []
    for row in queries.toLocalIterator():
        block.append((row["item_id"], row["text"]))
        if len(block) == ITEM_BLOCK:
            found_in.append(search(block))
            block = []
    if block:
        found_in.append(search(block))
    for part in found_in:
        results = part if part is found_in[0] else results.unionByName(part)
    return results


def _aligned(index: ItemIndex, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the texts, and a column (text number, item number, place) for each alignment.

    Probes of one copy agree on where it begins, give or take its edits, so places
    are 16 bytes wide.  An item whose first characters are gone may begin before its
    text does.
    """
    data, starts, lengths = join_texts(texts, GAP)
    width, stride = index.probing.width, index.probing.stride
    probes = np.maximum(lengths - width, 0) // stride + (lengths > 0)
    owner = np.repeat(np.arange(len(texts)), probes)
    at = starts[owner] + (np.arange(probes.sum()) - np.repeat(np.cumsum(probes) - probes, probes)) * stride
    found = [np.empty((3, 0), np.int64)]
    for first in range(0, len(at), PROBE_BLOCK):
        probe, item, begin = index.alignments(data, at[first : first + PROBE_BLOCK])
        found.append(np.unique(np.stack((owner[first + probe], item, begin // 16)), axis=1))
    return starts, np.unique(np.concatenate(found, axis=1), axis=1)


def _matches(index: ItemIndex, texts: list[bytes], max_edits: float) -> list[tuple[int, int, int]]:
    """(text number, item_id, distance) of the items within the allowed edits."""
    starts, aligned = _aligned(index, texts)
    best: dict[tuple[int, int], int] = {}
    for d, i, place in aligned.T.tolist():
        item_id, text = index.items[i]
        allowed = int(max_edits * len(text))
        if best.get((d, item_id), allowed + 1) == 0:
            continue
        slack, size = 16 + allowed * 2, len(text.encode())
        first = place * 16 - int(starts[d])
        window = texts[d][max(first - slack, 0) : max(first + size + slack, 0)].decode(errors="ignore")
        distance = 0 if text in window else edit_distance_within(text, window)
        if distance <= min(allowed, best.get((d, item_id), allowed)):
            best[d, item_id] = distance
    return [(d, i, n) for (d, i), n in best.items()]


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_items(documents(spark, data_dir), benchmark(spark, data_dir))
