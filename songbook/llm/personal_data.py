"""Find personal data: strict patterns, and a conditional random field for the rest.

Strict patterns with checks (Luhn, number ranges, digit counts) find well-formed
addresses and numbers.  A linear-chain conditional random field over word shapes
adds what they miss, such as card numbers with a typing error or phone numbers
without a country code.  It is trained when needed from a small labelled table.

Every entity that it knows has a digit or an ``@`` in each of its words.  All other
words are therefore outside by definition, and decoding only the stretches between
them gives the same best labels as decoding the whole text.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from songbook.llm.tables import documents
from songbook.session import ship_package

KINDS = ["email", "ip", "card", "phone"]
#: Runs are taken whole and tried from their first character only, so long runs take linear time.
PATTERNS = {
    "email": re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: An address right behind another one may begin within a run.
NEXT_EMAIL = re.compile(PATTERNS["email"].pattern.split(")", 1)[1])
TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\S")
MARKED = re.compile(r"[0-9@]")
#: Label 0 is outside; kind k begins with 2k + 1 and goes on with 2k + 2.
LABELS = 2 * len(KINDS) + 1
#: Tokens decoded at a time; only a longer single stretch exceeds it.
DECODED_TOKENS = 1 << 16
FIELDS = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in found.split("."))
    digits = re.sub("[^0-9]", "", found)
    return 12 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def _matches(kind: str, text: str) -> Iterator[re.Match[str]]:
    """Leftmost matches of a kind that don't overlap."""
    if kind != "email":
        yield from PATTERNS[kind].finditer(text)
        return
    match = PATTERNS[kind].search(text)
    while match:
        yield match
        match = NEXT_EMAIL.match(text, match.end()) or PATTERNS[kind].search(text, match.end())


def strict_spans(text: str) -> list[Span]:
    """(start, kind number, end) of all well-formed matches, in order."""
    spans = []
    if MARKED.search(text):
        for k, kind in enumerate(KINDS):
            if kind == "email" and "@" not in text or kind == "phone" and "+" not in text:
                continue
            spans += [(m.start(), k, m.end()) for m in _matches(kind, text) if _valid(kind, m[0])]
    return sorted(spans)


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Runs of neighbouring words that each hold a digit or an ``@``."""
    at = 0
    while match := MARKED.search(text, at):
        start = match.start()
        while start > at and not text[start - 1].isspace():
            start -= 1
        end = match.end()
        while True:
            while end < len(text) and not text[end].isspace():
                end += 1
            after = end + 1
            while after < len(text) and not text[after].isspace():
                after += 1
            if end < len(text) and MARKED.search(text, end + 1, after):
                end = after
            else:
                break
        yield start, end
        at = end


def _shape(token: str) -> str:
    if token[0] in "0123456789":
        return f"9x{min(len(token), 20)}"
    if token[0].isalpha():
        return ("A" if token[0].isupper() else "a") + str(min(len(token), 4))
    return token


def features(text: str, start: int, end: int) -> tuple[list[tuple[int, int]], list[list[str]]]:
    """Places of the tokens in a stretch, and the word-shape features of each."""
    tokens = [(m.start(), m.end()) for m in TOKEN.finditer(text, start, end)]
    shapes = ["^", "^", *[_shape(text[a:b]) for a, b in tokens], "$", "$"]
    named = []
    for i, (a, _) in enumerate(tokens):
        two_back, back, here, on, two_on = shapes[i : i + 5]
        joined = "+" if i and tokens[i - 1][1] == a else " "
        named.append(
            [f"h{here}", f"b{back}{joined}", f"o{on}", f"p{back}{joined}{here}", f"n{here}/{on}", f"t{two_back}/{back}", f"f{on}/{two_on}"]
        )
    return tokens, named


@dataclass
class RandomField:
    """Weights of a linear-chain conditional random field."""

    names: dict[str, int]
    emit: np.ndarray
    move: np.ndarray

    def scores(self, named: list[list[str]]) -> np.ndarray:
        return np.array([self.emit[[self.names.get(f, 0) for f in token]].sum(0) for token in named])

    def decode(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """Best labels of all sequences at once (Viterbi)."""
        longest_first = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(sequences)
        first = 0
        while first < len(sequences):
            # Rows are padded to the longest, so long sequences go in smaller blocks.
            part = longest_first[first : first + max(DECODED_TOKENS // len(sequences[longest_first[first]]), 1)]
            first += len(part)
            size = np.array([len(sequences[i]) for i in part])
            scores = np.zeros((len(part), size.max(), LABELS))
            for row, i in enumerate(part):
                scores[row, : size[row]] = sequences[i]
            best, back = scores[:, 0].copy(), np.zeros(scores.shape, np.int8)
            for t in range(1, size.max()):
                on = size > t
                reach = best[on][:, :, None] + self.move
                back[on, t] = reach.argmax(1)
                best[on] = reach.max(1) + scores[on, t]
            label, rows = best.argmax(1), np.arange(len(part))
            labels = np.zeros(scores.shape[:2], np.int64)
            for t in reversed(range(size.max())):
                on = size > t
                labels[on, t] = label[on]
                label = np.where(on, back[rows, t, label], label)
            for row, i in enumerate(part):
                out[i] = labels[row, : size[row]]
        return out


def train(examples: list[tuple[str, list[Span]]], steps: int = 80, rate: float = 0.2, decay: float = 1e-3) -> RandomField:
    """Fit a random field to labelled texts by gradient ascent on their likelihood."""
    names: dict[str, int] = {"": 0}
    rows = []
    for text, spans in examples:
        for start, end in stretches(text):
            tokens, named = features(text, start, end)
            labels = [0] * len(tokens)
            for a, kind, b in spans:
                inside = [i for i, (x, y) in enumerate(tokens) if a <= x and y <= b]
                for i in inside:
                    labels[i] = 2 * kind + (1 if i == inside[0] else 2)
            rows.append(([[names.setdefault(f, len(names)) for f in token] for token in named], labels))
    longest = max(len(labels) for _, labels in rows)
    active = np.zeros((len(rows), longest, len(names)), np.float32)
    gold, on = np.zeros((len(rows), longest, LABELS)), np.zeros((len(rows), longest, 1))
    for r, (ids, labels) in enumerate(rows):
        for t, (token, label) in enumerate(zip(ids, labels, strict=True)):
            active[r, t, token], gold[r, t, label], on[r, t] = 1, 1, 1
    flat = active.reshape(-1, len(names))
    weights = [np.zeros((len(names), LABELS)), np.zeros((LABELS, LABELS))]
    slopes = [np.zeros_like(w) for w in weights]
    for _ in range(steps):
        single, pairs = _expected((flat @ weights[0].astype(np.float32)).reshape(gold.shape), weights[1], on)
        true_pairs = np.einsum("rta,rtb->ab", gold[:, :-1], gold[:, 1:])
        ascent = flat.T @ (gold - single).reshape(-1, LABELS).astype(np.float32), true_pairs - pairs
        for w, slope, up in zip(weights, slopes, ascent, strict=True):
            up = up - decay * len(rows) * w
            slope += up**2
            w += rate * up / np.sqrt(slope + 1e-9)
    weights[0][0] = 0
    return RandomField(names, *weights)


def _expected(scores: np.ndarray, move: np.ndarray, on: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label and label-pair expectations from scaled forward and backward sums."""
    emit, step = np.exp(scores - scores.max(2, keepdims=True)), np.exp(move)
    ahead, behind = np.zeros_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(1, keepdims=True)
    for t in range(1, emit.shape[1]):
        ahead[:, t] = (ahead[:, t - 1] @ step) * emit[:, t]
        ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
    for t in reversed(range(emit.shape[1] - 1)):
        back = (emit[:, t + 1] * behind[:, t + 1]) @ step.T
        behind[:, t] = np.where(on[:, t + 1] > 0, back / back.sum(1, keepdims=True), 1.0)
    single = ahead * behind
    single /= single.sum(2, keepdims=True)
    pairs = np.zeros_like(move)
    for t in range(1, emit.shape[1]):
        both = ahead[:, t - 1, :, None] * step * (emit[:, t] * behind[:, t])[:, None, :]
        pairs += (both / both.sum((1, 2), keepdims=True) * on[:, t, :, None]).sum(0)
    return single * on, pairs


def labelled_examples(n: int = 400, seed: int = 7) -> list[tuple[str, int, int, int]]:
    """A small labelled table, made up by rule: (text, kind number or -1, start, end)."""
    rng = random.Random(seed)
    digits = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    word = lambda: "".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randint(2, 9)))
    hexes = lambda k: "".join(rng.choice("0123456789abcdef") for _ in range(k))
    part = lambda: str(rng.randint(0, 255))
    makers = [
        (0, lambda: f"{rng.choice([word(), digits(2)])}@{word()}{rng.choice(['', digits(1)])}.{word()}.com"),
        (0, lambda: f"{word()}.{word()}@{word()}"),
        (1, lambda: ".".join(part() for _ in range(4))),
        (2, lambda: digits(16)),
        (2, lambda: rng.choice(" -").join([digits(4), digits(4), digits(4), digits(4)])),
        (3, lambda: f"+{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)}"),
        (3, lambda: f"({digits(3)}) {digits(3)}-{digits(4)}"),
        (3, lambda: f"{digits(3)}-{digits(3)}-{digits(4)}"),
        (-1, lambda: str(rng.randint(1900, 2030))),
        (-1, lambda: digits(rng.randint(1, 9))),
        (-1, lambda: f"{digits(2)}.{digits(2)}"),
        (-1, lambda: f"{rng.randint(1990, 2030)}-{digits(2)}-{digits(2)}"),
        (-1, lambda: f"{digits(2)}:{digits(2)}"),
        (-1, lambda: f'"{hexes(40)}"'),
        (-1, lambda: f"{digits(1)}.{digits(1)}.{digits(1)}"),
        (-1, lambda: f"{word()}{digits(2)}"),
    ]
    rows = []
    for i in range(n):
        kind, make = makers[i % len(makers)]
        before = " ".join(word() for _ in range(3)) + " "
        found = make()
        rows.append((before + found + rng.choice(["", ".", ",", " " + word()]), kind, len(before), len(before) + len(found)))
    return rows


def find_personal_data(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Personal data in every text of ``docs`` (doc_id, text); columns as in ``FIELDS``.

    The counts and ``base_sha256`` cover the strict matches.  ``spans`` also lists
    what the random field adds where no strict match lies.  Spans are written as
    ``kind:start:end`` in code points, end exclusive, by start and then kind.
    ``labelled`` (text, kind, start, end) is the small table to learn from; kind -1
    marks text without personal data.

    A NULL or empty text has no spans.  Repeated rows each get a row.
    """
    ship_package(docs.sparkSession)
    table = labelled.select("text", "kind", "start", "end").collect()
    field = train([(r.text, [(r.start, r.kind, r.end)] if r.kind >= 0 else []) for r in table])
    shared = docs.sparkSession.sparkContext.broadcast(field)
    schema = pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in FIELDS.split(", ")])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                texts = [t or "" for t in batch.column("text").to_pylist()]
                strict = [strict_spans(t) for t in texts]
                added = field_spans(shared.value, texts)
                rows = []
                for doc, base, more in zip(batch.column("doc_id").to_pylist(), strict, added, strict=True):
                    new = [s for s in more if not any(s[0] < b[2] and b[0] < s[2] for b in base)]
                    counts = [sum(k == kind for _, k, _ in base) for kind in range(len(KINDS))]
                    digest = hashlib.sha256(written(base).encode()).hexdigest()
                    rows.append((doc, *counts, digest, written(sorted(base + new))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), schema.types, strict=True)], schema=schema
                )

    return docs.select("doc_id", "text").mapInArrow(find, FIELDS)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def field_spans(field: RandomField, texts: list[str]) -> list[list[Span]]:
    """What the random field labels in each text.

    A span goes on only from one token to the next of the same stretch, so it never covers other words.
    """
    found: list[list[Span]] = [[] for _ in texts]
    places, scores = [], []
    for i, text in enumerate(texts):
        for start, end in stretches(text):
            tokens, named = features(text, start, end)
            places.append((i, tokens))
            scores.append(field.scores(named))
    for (i, tokens), labels in zip(places, field.decode(scores), strict=True):
        inside = None
        for (start, end), label in zip(tokens, labels.tolist(), strict=True):
            kind = (label - 1) // 2
            if label and label % 2:
                found[i].append((start, kind, end))
                inside = kind
            elif label and inside == kind:
                found[i][-1] = (found[i][-1][0], kind, end)
            else:
                inside = None
    return found


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents, with a field trained from the made-up table."""
    labelled = spark.createDataFrame(labelled_examples(), "text string, kind int, start int, end int")
    return find_personal_data(documents(spark, data_dir), labelled)
