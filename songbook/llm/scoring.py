"""Score texts with a context-tree-weighting byte model trained on the corpus.

A byte is eight binary choices.  For each choice, a tree of contexts (the bytes
just before) counts zeros and ones, and context tree weighting mixes the
Krichevsky-Trofimov estimates of all depths by how well each explained the
training text.  The training counts fix these weights, so the whole mixture
becomes one number for every byte after every context.

The trees hold every context of ``ROOT`` to ``DEPTH`` bytes in the training text,
however rare.  All contexts with the same last ``ROOT`` bytes form a tree of their own,
so the trees are weighted side by side.  Where the training text lacks a context, the
longest one that it has decides.  Contexts shorter than ``ROOT`` bytes, at most 257, decide
where even that is missing.

A smoothed word-frequency score serves as the base line.  Both models look up what is
frequent in memory, in tables whose size is bounded.  All else goes through a join, so no
context and no word is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.llm.strings import join_texts, text_slices, word_hashes
from songbook.llm.tables import documents, stored
from songbook.session import ship_package

DEPTH = 6
ROOT = 2
#: Grams weighted together in a task; only a single larger tree exceeds it.
TREE_GRAMS = 1 << 18
#: Grams and words held in a counting task before and after they are summed up.
HELD = 3_000_000
GAP = bytes(DEPTH + 1)
#: Hash that stands for the end of a text among the word hashes.
END_WORD = 1
COUNTS = pa.schema([("kind", pa.int32()), ("key", pa.int64()), ("n", pa.int64())])
GRAM, WORD = 0, 1


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts, and an end each, after its context; and where each text's begin.

    The context's last byte comes first, so grams with the same recent bytes sort together.
    """
    data, starts, lengths = join_texts(texts, GAP)
    first = np.concatenate(([0], np.cumsum(lengths + 1)[:-1]))
    # Eight bytes as one number: the byte itself is the highest, then its context from the last byte on.
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    eight = eight[np.arange(int((lengths + 1).sum())) + np.repeat(starts - 7 - first, lengths + 1)]
    keys = eight >> np.uint64(56)
    keys |= eight & np.uint64(0x00FFFFFFFFFFFF00)
    return keys.view(np.int64), first


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every token, ends of texts included."""
    data, starts, _ = join_texts(texts, b"\n")
    at, hashes = word_hashes(data)
    owner = np.searchsorted(starts, at, "right") - 1
    ends = np.arange(len(texts))
    return np.concatenate((owner, ends)), np.concatenate((hashes, np.full(len(texts), END_WORD)))


def _heads(values: np.ndarray) -> np.ndarray:
    """Where each different value begins in sorted ones."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(new)


def _counted(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    values = np.concatenate(parts)
    values.sort()
    heads = _heads(values)
    return values[heads], np.diff(np.append(heads, len(values)))


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, n = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys)
    keys = keys[order]
    heads = _heads(keys)
    return keys[heads], np.add.reduceat(n[order], heads)


def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training counts of byte grams and words in a partition, as (kind, key, n).

    Grams of held-out texts are listed too, without adding to any count.
    """
    found: dict[int, list] = {GRAM: [], WORD: []}
    fresh: dict[tuple[int, bool], list] = {(GRAM, False): [], (GRAM, True): [], (WORD, False): []}

    def sum_up(most: int) -> Iterator[pa.RecordBatch]:
        for (kind, held_out), parts in fresh.items():
            if parts:
                keys, n = _counted(parts)
                parts.clear()
                found[kind].append((keys, 0 * n if held_out else n))
        for kind, parts in found.items():
            if sum(len(k) for k, _ in parts) > most:
                keys, n = _merge(parts)
                parts[:] = [(keys, n)]
                if len(keys) > most * 2 // 3:
                    parts.clear()
                    for i in range(0, len(keys), 1 << 17):
                        part = slice(i, i + (1 << 17))
                        kinds = np.full(len(keys[part]), kind, np.int32)
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (kinds, keys[part], n[part])], schema=COUNTS)

    size = 0
    for batch, texts in text_slices(batches):
        held = batch.column("held_out").to_pylist()
        for held_out in (False, True):
            part = [t.lower() for t, h in zip(texts, held, strict=True) if h == held_out]
            if part:
                fresh[GRAM, held_out].append(_grams(part)[0])
                size += len(fresh[GRAM, held_out][-1])
                if not held_out:
                    fresh[WORD, False].append(_words(part)[1])
        if size > HELD:
            yield from sum_up(HELD)
            size = 0
    yield from sum_up(0)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after a shift by 8; good to about 1e-12 for x >= 0.5."""
    shift = x.copy()
    for k in range(1, 8):
        shift *= x + k
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(shift)


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the KT estimator gives to a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


@dataclass
class ByteModel:
    """``child[context, byte]`` leads to the longer context (0: not kept); context 1 is empty.

    ``cost[context, byte]`` is the byte's log10 probability.
    """

    child: np.ndarray
    cost: np.ndarray

    def shares(self) -> np.ndarray:
        """After each single byte, the probability of all bytes below 0, 1, ... 256."""
        context = np.where(self.child[1] > 0, self.child[1], 1)
        below = np.zeros((256, 257))
        np.cumsum(10.0 ** self.cost[context].astype(np.float64), axis=1, out=below[:, 1:])
        return below


def build_model(depth: np.ndarray, context: np.ndarray, byte: np.ndarray, n: np.ndarray) -> ByteModel:
    """Weight the context trees; counts n of ``byte`` after ``context`` (its last ``depth`` bytes).

    A kept context's shorter forms must be kept too, which holds when contexts
    are kept by their counts.
    """
    ids, node = np.unique((depth.astype(np.int64) << 48) | context, return_inverse=True)
    node, size = node + 1, len(ids) + 1
    level, text = ids >> 48, ids & ((1 << 48) - 1)
    oldest = np.where(level > 0, text >> (8 * np.maximum(level - 1, 0)), 0)
    shorter = ((level - 1) << 48) | (text & ((1 << (8 * np.maximum(level - 1, 0))) - 1))
    parent = np.zeros(size, np.int64)
    parent[2:] = np.searchsorted(ids, shorter[1:]) + 1
    child = np.zeros((size, 256), np.int32)
    child[parent[2:], oldest[1:]] = np.arange(2, size)
    counts = np.zeros((size, 256), np.float32)
    counts[node, byte] = n
    by_level = [np.flatnonzero(level == d) + 1 for d in range(int(level.max()) + 1)]

    cost = np.zeros((size, 256), np.float32)
    for bit in range(8):
        for prefix in range(1 << bit):
            width = 256 >> bit
            span = slice(prefix * width, (prefix + 1) * width)
            half = span.start + width // 2
            pair = np.stack((counts[:, span.start : half].sum(1), counts[:, half : span.stop].sum(1))).astype(np.float64)
            one = _predict_one(pair, parent, by_level)
            cost[:, span.start : half] += np.log10(1 - one)[:, None]
            cost[:, half : span.stop] += np.log10(one)[:, None]
    return ByteModel(child, cost)


def _predict_one(pair: np.ndarray, parent: np.ndarray, by_level: list[np.ndarray]) -> np.ndarray:
    """Each context's mixed probability of a one, for one binary choice."""
    kept = np.zeros_like(pair)
    for nodes in by_level[1:]:
        for side in (0, 1):
            np.add.at(kept[side], parent[nodes], pair[side, nodes])
    rest = np.maximum(pair - kept, 0)
    alone, below = _log_kt(*pair), _log_kt(*rest)
    whole = alone.copy()
    inner = kept.sum(0) > 0
    for nodes in reversed(by_level):
        whole[nodes] = np.where(inner[nodes], np.logaddexp(alone[nodes], below[nodes]) - np.log(2), alone[nodes])
        if nodes[0] > 1:
            np.add.at(below, parent[nodes], whole[nodes])
    weight = np.where(inner, 1 / (1 + np.exp(np.clip(below - alone, -700, 700))), 1.0)
    estimate = (pair[1] + 0.5) / (pair.sum(0) + 1)
    rest_estimate = (rest[1] + 0.5) / (rest.sum(0) + 1)
    mixed = weight * estimate + (1 - weight) * rest_estimate
    # A context's probability passes up through every shorter context's mixture:
    # keep the mixture above each context as a share and an offset.
    share, offset = np.ones_like(mixed), np.zeros_like(mixed)
    for nodes in by_level[1:]:
        up = parent[nodes]
        share[nodes] = share[up] * (1 - weight[up])
        offset[nodes] = offset[up] + share[up] * weight[up] * estimate[up]
    return np.clip(offset + share * mixed, 1e-12, 1 - 1e-12)


def _short_contexts(grams: DataFrame) -> ByteModel | None:
    """The model of contexts of one byte and none; None without training text."""
    table = (
        grams.where("n > 0")
        .groupBy(F.shiftright("key", 8 * DEPTH).alias("context"), F.col("key").bitwiseAND(F.lit(255)).alias("byte"))
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    if table.empty:
        return None
    context, byte, n = (table[c].to_numpy(np.int64) for c in ("context", "byte", "n"))
    total = np.bincount(byte, n, 256)
    seen = np.flatnonzero(total)
    depth = np.repeat([0, 1], [len(seen), len(n)])
    return build_model(
        depth, np.concatenate((0 * seen, context)), np.concatenate((seen, byte)), np.concatenate((total[seen], n))
    )


def gram_costs(keys: np.ndarray, n: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Log10 probability of each gram's byte after its context, from training counts ``n``.

    ``keys`` are sorted and hold whole trees.  ``shares`` are those of the short contexts.
    """
    codes, counts, longer = [keys], [n], []
    for _ in range(DEPTH - ROOT):
        # Without the context's oldest byte.
        shorter, up = np.unique((codes[-1] >> 16 << 8) | (codes[-1] & 255), return_inverse=True)
        longer.append(up)
        counts.append(np.bincount(up, counts[-1], len(shorter)))
        codes.append(shorter)
    cost, decided = np.zeros(len(keys)), np.zeros(len(keys), np.int64)
    for bit in range(8):
        one, p, seen = _bit_chances(codes, counts, longer, bit)
        cost += np.where(seen, np.log10(np.where(one, p, 1 - p)), 0)
        decided += seen
    # The training text lacks the remaining bits after the last ROOT bytes.
    rest = np.flatnonzero(decided < 8)
    recent, byte, width = keys[rest] >> (8 * DEPTH), keys[rest] & 255, 1 << (8 - decided[rest])
    low = byte // width * width
    own, among = (shares[recent, end] - shares[recent, start] for start, end in ((byte, byte + 1), (low, low + width)))
    cost[rest] += np.log10(own / among)
    return cost


def _bit_chances(
    codes: list[np.ndarray], counts: list[np.ndarray], longer: list[np.ndarray], bit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each gram's bit, the probability that it is one, and whether the training text decides it.

    Levels go from the longest contexts to the shortest.  A node is a context with the
    bits already known; ``longer`` leads from a level's codes to the next one's.
    """
    node, nodes, up = [], [], []
    for level, (code, n) in enumerate(zip(codes, counts, strict=True)):
        known = code >> (8 - bit)
        heads = _heads(known)
        node.append(np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(code)))))
        ones = np.add.reduceat(n * ((code >> (7 - bit)) & 1), heads).astype(np.float64)
        nodes.append((np.add.reduceat(n, heads) - ones, ones))
        if level:
            up.append(node[level][longer[level - 1][before]])
        before = heads
    whole, weights = _log_kt(*nodes[0]), [np.ones(len(nodes[0][0]))]
    for pair, parent in zip(nodes[1:], up, strict=True):
        alone, below = _log_kt(*pair), np.bincount(parent, whole, len(pair[0]))
        whole = np.logaddexp(alone, below) - np.log(2)
        weights.append(1 / (1 + np.exp(np.clip(below - alone, -700, 700))))
    zeros, ones = nodes[-1]
    estimate, seen = (ones + 0.5) / (zeros + ones + 1), zeros + ones > 0
    share, offset = np.ones(len(ones)), np.zeros(len(ones))
    for (zeros, ones), parent, weight in zip(nodes[-2::-1], up[::-1], weights[:0:-1], strict=True):
        held = zeros + ones > 0
        above, weight = estimate[parent], np.where(held, weight[parent], 0)
        offset = offset[parent] + share[parent] * weight * above
        share = share[parent] * (1 - weight)
        estimate = np.where(held, (ones + 0.5) / (zeros + ones + 1), above)
        seen = seen[parent]
    p = np.clip(offset + share * estimate, 1e-12, 1 - 1e-12)
    return (codes[0] >> (7 - bit)) & 1 == 1, p[node[0]], seen[node[0]]


def weigh_trees(shares: np.ndarray):
    """Task function: the cost of grams that come sorted, with all of a tree in one partition."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(keys: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
            cost = gram_costs(keys, n, shares).astype(np.float32)
            for i in range(0, len(keys), 1 << 17):
                part = slice(i, i + (1 << 17))
                yield pa.RecordBatch.from_arrays([pa.array(x[part]) for x in (keys, n, cost)], names=["key", "n", "cost"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            held.append(tuple(batch.column(c).to_numpy() for c in ("key", "n")))
            if sum(len(k) for k, _ in held) >= TREE_GRAMS:
                keys, n = (np.concatenate(x) for x in zip(*held, strict=True))
                tree = keys >> (8 * (DEPTH + 1 - ROOT))
                end = np.searchsorted(tree, tree[-1])
                if end:
                    yield from rows(keys[:end], n[:end])
                held = [(keys[end:], n[end:])]
        if sum(len(k) for k, _ in held):
            yield from rows(*(np.concatenate(x) for x in zip(*held, strict=True)))

    return weigh


def _least_count(costs: DataFrame, limit: int) -> float:
    """A training count that at most ``limit`` grams reach."""
    step = F.floor(F.log2("n") * 8)
    held, least = 0, float("inf")
    for row in costs.where("n > 0").groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        held += row["count"]
        if held > limit:
            break
        least = 2 ** (row["step"] / 8)
    return least


def _known_costs(texts: list[bytes], keys: np.ndarray, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's sum of the costs listed, and all other grams with their text's number."""
    grams, first = _grams(texts)
    order = np.argsort(grams)
    grams = grams[order]
    heads = _heads(grams)
    each = np.diff(np.append(heads, len(grams)))
    place = np.minimum(np.searchsorted(keys, grams[heads]), max(len(keys) - 1, 0))
    known = keys[place] == grams[heads] if len(keys) else np.zeros(len(heads), bool)
    found = np.zeros(len(heads))
    found[known] = costs[place[known]]
    values = np.empty(len(grams))
    values[order] = np.repeat(found, each)
    others = np.repeat(~known, each)
    owner = np.searchsorted(first, order[others], "right") - 1
    by_text = np.argsort(owner, kind="stable")
    return np.add.reduceat(values, first), owner[by_text], grams[others][by_text]


def score_documents(docs: DataFrame, frequent: int = 65536, grams_in_memory: int = 1 << 22) -> DataFrame:
    """Byte-model score and word base line of every row of ``docs`` (doc_id, text).

    Documents whose id's CRC-32 (as text) leaves remainder 1 by 5 are held out;
    all others train both models.  A-Z are lower-cased first.  Returns doc_id,
    held_out, n_tokens, n_known, train_tokens, base_score, score (both log10
    probabilities) and ``bits_per_byte``.

    A NULL text counts as empty, which is an end alone.  A NULL doc_id hashes
    like an empty text.  Repeated rows are scored, and train, once each.

    Words that make up at least one in ``frequent`` tokens, and the ``grams_in_memory`` most
    frequent grams, are looked up in memory.  Neither changes a score.
    """
    spark = docs.sparkSession
    ship_package(spark)
    remainder = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5
    texts = docs.select("doc_id", "text", (remainder == 1).alias("held_out"))
    counts = stored(
        texts.select("text", "held_out")
        .mapInArrow(count_texts, "kind int, key long, n long")
        .groupBy("kind", "key")
        .agg(F.sum("n").alias("n")),
        "text_counts",
    )
    grams, words = (counts.where(F.col("kind") == k).select("key", "n") for k in (GRAM, WORD))
    short = _short_contexts(grams)
    if short:
        trees = grams.repartition(F.shiftright("key", 8 * (DEPTH + 1 - ROOT))).sortWithinPartitions("key")
        costs = trees.mapInArrow(weigh_trees(short.shares()), "key long, n long, cost float")
    else:
        costs = grams.withColumn("cost", F.lit(None).cast("float"))
    costs = stored(costs, "gram_costs")
    least = _least_count(costs, grams_in_memory)
    table = costs.where(F.col("n") >= least).select("key", "cost").toArrow()
    order = np.argsort(table["key"].to_numpy())
    model = tuple(table[c].to_numpy()[order] for c in ("key", "cost"))
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("key")).first()
    common = words.where(F.col("n") * frequent >= tokens).orderBy("key").toPandas()
    shared = spark.sparkContext.broadcast((model, common["key"].to_numpy(np.int64), common["n"].to_numpy(np.int64)))
    floor = tokens + 0.5 * (distinct + 1)
    schema = pa.schema(
        [(c, pa.int64()) for c in ("row", "doc_id")]
        + [("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("n_bytes", pa.int64())]
        + [("base", pa.float64()), ("score", pa.float64())]
        + [(c, pa.list_(pa.int64())) for c in ("rare_words", "rare_grams")]
    )

    def lists(owner: np.ndarray, values: np.ndarray, n: int) -> pa.ListArray:
        ends = np.cumsum(np.bincount(owner, minlength=n))
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(values))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, keys, sizes = shared.value
        row = TaskContext.get().partitionId() << 36
        for batch, raw in text_slices(batches):
            raw = [t.lower() for t in raw]
            owner, hashes = _words(raw)
            place = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
            known = keys[place] == hashes if len(keys) else np.zeros(len(hashes), bool)
            gains = np.log10((sizes[place[known]] + 0.5) / floor)
            order = np.argsort(owner[~known], kind="stable")
            sums, gram_owner, rare_grams = _known_costs(raw, *model)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(row, row + len(raw))),
                    batch.column("doc_id").cast(pa.int64()),
                    batch.column("held_out"),
                    pa.array(np.bincount(owner, minlength=len(raw))),
                    pa.array(np.bincount(owner[known], minlength=len(raw))),
                    pa.array([len(t) for t in raw], pa.int64()),
                    pa.array(np.bincount(owner[known], gains, len(raw))),
                    pa.array(sums),
                    lists(owner[~known], hashes[~known][order], len(raw)),
                    lists(gram_owner, rare_grams, len(raw)),
                ],
                schema=schema,
            )
            row += len(raw)

    fields = (
        "row long, doc_id long, held_out boolean, n_tokens long, n_known long, n_bytes long, "
        "base double, score double, rare_words array<long>, rare_grams array<long>"
    )
    scored = stored(texts.mapInArrow(score, fields), "scored_documents")
    gain = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / floor)
    rare_words = scored.select("row", F.explode("rare_words").alias("key")).join(words, "key", "left")
    rare_grams = scored.select("row", F.explode("rare_grams").alias("key")).join(costs.where(F.col("n") < least), "key")
    rest = (
        rare_words.select("row", gain.alias("gain"), F.col("n").isNotNull().cast("long").alias("known"))
        .unionByName(rare_grams.select("row", "cost"), allowMissingColumns=True)
        .groupBy("row")
        .agg(F.sum("gain").alias("rest"), F.sum("known").alias("rest_known"), F.sum("cost").alias("rest_cost"))
    )
    score_sum = F.col("score") + F.coalesce("rest_cost", F.lit(0.0)) if short else F.lit(None).cast("double")
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rest_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0))).alias("base_score"),
        score_sum.alias("score"),
        (-score_sum * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents under models trained on four fifths of them."""
    return score_documents(documents(spark, data_dir))
