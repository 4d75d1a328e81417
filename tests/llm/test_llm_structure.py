"""Manifests, periodic runs and page texts, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from songbook.llm import manifest, page_text, periodic

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DOCS = "doc_id long, source string, lang string, n_chars int, text string, node string, size int"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row) -> str:
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree and every leaf's siblings, level by level."""
    proofs: list[list[tuple[str, str]]] = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    proofs[leaf].append(("".join(nodes[run[0] : i]), "".join(nodes[i + 1 : run[-1] + 1])))
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [_hash(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


@pytest.fixture(scope="module")
def rows():
    """Trees of 1 to 28 leaves, a missing and an empty source, repeated rows and ids."""
    sizes = {None: 4, "": 1, "a": 3, "b": 9, "c": 28, "ä": 10, "z": 2}
    out = [(i * 7 % 29, s, None if i % 3 else "en", i, f"text\n{i}", "x", 1) for s, n in sizes.items() for i in range(n)]
    return [*out, out[-1], (5, "b", "", None, None, None, None), (None, "b", None, None, "", None, None)]


def test_manifest_equals_hashing_by_hand(spark, rows):
    sources: dict = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    tops, below = [], []
    for name in names:
        ordered = sorted(sources[name], key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        top, proofs = _tree([_leaf(r) for r in ordered])
        tops.append(top)
        below.append([(r[0], _leaf(r), proof) for r, proof in zip(ordered, proofs, strict=True)])
    root, above = _tree(tops)
    expected = Counter(
        (doc_id, leaf, top, root, tuple(proof + rest))
        for top, rest, leaves in zip(tops, above, below, strict=True)
        for doc_id, leaf, proof in leaves
    )
    made = manifest.build_manifest(spark.createDataFrame(rows, DOCS).repartition(5))
    found = made.select("doc_id", "leaf", "subroot", "root", "proof").collect()
    assert Counter((*r[:4], tuple(map(tuple, r.proof))) for r in found) == expected


def test_proofs_tell_changed_rows(spark, rows):
    docs = spark.createDataFrame(rows, DOCS).withColumn("now", F.when(F.col("n_chars") % 2 == 0, "other").otherwise(F.col("text")))
    docs = docs.withColumn("received", manifest.row_digest(*FIELDS[:-1], "now"))
    made = manifest.build_manifest(docs, keep=["received", "n_chars"])
    checked = made.select("n_chars", (manifest.folded("received", "proof") == F.col("root")).alias("same")).collect()
    assert len(checked) == len(rows)
    assert all(r.same == (r.n_chars is None or r.n_chars % 2 == 1) for r in checked)


def test_small_manifests(spark, rows):
    one = manifest.build_manifest(spark.createDataFrame(rows[:1], DOCS)).collect()
    assert [(r.leaf, r.subroot, r.root, r.proof) for r in one] == [(_leaf(rows[0]),) * 3 + ([],)]
    assert manifest.build_manifest(spark.createDataFrame([], DOCS)).count() == 0


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run of at least 6 words and 4 periods, by trying all periods."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(6, 4 * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_periodic_runs(spark):
    rng = random.Random(8)
    texts = [None, "", " \n", "one", "a " * 5, "a " * 6, "a\tb\n" * 4 + "a", "x y z " * 4000, "ñ ü " * 7]
    for _ in range(300):
        parts: list[str] = []
        while len(parts) < rng.randint(1, 80):
            parts += rng.choices("a b c the".split(), k=rng.randint(1, 6)) * rng.choice([1, 1, 3, 4, 9])
        texts.append(rng.choice(" \n").join(parts))
    rows = [(i if i % 9 else None, t, "x") for i, t in enumerate(texts)] + [(6, texts[6], "x")]
    expected: Counter = Counter()
    for i, text, _ in rows:
        words = (text or "").encode().split()
        runs = _runs(words) if len(words) < 1000 else [(0, len(words), 3)]
        dropped = {w for start, length, period in runs for w in range(start + period, start + length)}
        kept = b" ".join(word for w, word in enumerate(words) if w not in dropped).decode()
        expected[i, tuple(sorted(runs, key=lambda r: (r[0], r[2]))), kept] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic.find_periodic_runs(docs).collect()
    assert Counter((r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in found) == expected
    assert sum(len(runs) for _, runs, _ in expected) > 300
    assert periodic.find_periodic_runs(docs.limit(0)).count() == 0


PROSE = "It was the best of times and the worst of times, and that is all there is to say of it, as far as we know."

# Web pages made up for these tests: (html, main text).
PAGES = [
    (None, ""),
    ("", ""),
    ("just words", ""),
    (f"<p>{PROSE}", PROSE),
    ("<nav>Menu</nav><article><h1>Gr&uuml;&szlig;e &amp; more</h1><p>Un<b>us</b>ual \n\n words<br>here<p>x &lt; y</article>", "Grüße & more\nUnusual words here\nx < y"),
    (f"<article><p>{PROSE}</p><div class='post-ad'>{PROSE}</div><p>End.</p></article><section id=comments><p>{PROSE}</section>", f"{PROSE}\nEnd."),
    (f"<body class='has-sidebar'><header>Site</header><div><h2>Title</h2><p>{PROSE}</p><p>Bye.</p></div><footer>{PROSE}</footer>", f"Title\n{PROSE}\nBye."),
    (f"<div>{PROSE}</div><ul><li><a href='/a>b'>One two</a><li><a>Three</a></ul><p>Contact</p>", PROSE),
    (f"<main><script>var a = '</p>{PROSE}';</script>Text<!-- <p>no</p> --> goes on<form>{PROSE}</form></main>", "Text goes on"),
    (f"<article>a<p hidden>{PROSE}</p><p style='display: none'>b</p><aside>c</aside><p>d</article>", "a\nd"),
    (f"<article>kept<!-- never closed {PROSE}</article>", "kept"),
]


def test_page_texts(spark):
    rows = [(i if i else None, f"http://x/{i}", html, "x", 1) for i, (html, _) in enumerate(PAGES)]
    rows.append(rows[4])
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    found = page_text.extract_text(pages)
    expected = Counter((r[0], r[1], PAGES[r[0] or 0][1]) for r in rows)
    assert Counter(map(tuple, found.collect())) == expected
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_long_and_broken_pages_take_linear_time():
    for piece in ("<a ", "<!--", '<a x="', "<b>", "<script>", "&", "<", "<div>a", "<p>a"):
        page_text.main_text(piece * 50_000)
    assert page_text.main_text(f"<article>{'<p>word ' * 50_000}") == "\n".join(["word"] * 50_000)
