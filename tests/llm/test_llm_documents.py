"""Document operators against plain-Python versions, on rows made up for these tests."""

from __future__ import annotations

import functools
import hashlib
import math
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from songbook.llm import decontaminate, lines, near_copies, packing, personal_data, quality, repeats, scoring

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, n_lines string, piece int, digest string"


def _prose(rng, n):
    syllables = "the of and re in on er le ha ti à ñ ß 漢".split()
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


def _made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    long = [_prose(rng, 120) for _ in range(6)]
    near = long[0].split(" ")
    near[60] = "changed"
    menu = "  Home | News | About us | Contact\t"
    return [
        None, "", " \n\t\n", "one", "two words", "a b c d e", "A B c d e", *long, long[1], " ".join(near),
        *[f"{menu}\n{_prose(rng, 30)}\n{menu.strip().upper()}" for _ in range(4)],
        long[2] + "\n" + long[3][:450] + "\n" + _prose(rng, 20), "same line here, long enough\n" * 30, _prose(rng, 6000),
        "x" * 900,
    ]


@pytest.fixture(scope="module")
def texts():
    found = list(enumerate(_made_up_texts()))
    return [*found, found[9]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 5 else None, "x", 1, None) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_lines(docs, texts, empty):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders: dict[str, set] = {}
    for i, t in texts:
        for line in (t or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    expected = Counter()
    for i, t in texts:
        all_lines = (t or "").split("\n")
        kept = [x for x in all_lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        expected[i, len(all_lines), len(all_lines) - len(kept), "\n".join(kept)] += 1
    out = lines.drop_repeated_lines(docs)
    assert Counter(map(tuple, out.select("doc_id", "n_lines", "n_dropped", "text").collect())) == expected
    assert sum(n for _, _, n, _ in expected) > 0
    assert lines.drop_repeated_lines(empty).count() == 0


def test_quality_measures(docs, texts, empty):
    expected = Counter()
    for i, t in texts:
        words = WORD.findall(t or "")
        seen, repeated_lines, windows = set(), 0, Counter(zip(words, words[1:], words[2:]))
        for line in (t or "").split("\n"):
            if WORD.search(line):
                repeated_lines += line in seen
                seen.add(line)
        inside = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", t or ""))
        expected[i, len(words), sum(map(len, words)), symbols, repeated_lines, len(inside), failed] += 1
    out = quality.judge_quality(docs)
    assert Counter(map(tuple, out.select("doc_id", *quality.MEASURES, "base_failed").collect())) == expected
    assert not out.where("base_failed AND kept").count()
    assert quality.judge_quality(empty).count() == 0


def test_quality_rejects_what_does_not_look_like_prose(spark):
    rng = random.Random(5)
    good = [_prose(rng, 150) for _ in range(40)]
    bad = [" ".join(w + "$$$" for w in _prose(rng, 150).split(" ")) for _ in range(5)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(good + bad)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality.judge_quality(docs).where("kept").collect()}
    assert kept == set(range(40))


def test_near_copy_groups(docs, texts, empty):
    sets = {}
    for i, t in texts:
        w = WORD.findall((t or "").translate(LOWER))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    expected = Counter((i, len(sets[i]), group[i]) for i, _ in texts)
    assert Counter(map(tuple, near_copies.near_copy_groups(docs).collect())) == expected
    assert near_copies.near_copy_groups(empty).count() == 0


def test_families_apart_are_joined_through_tiles(spark, monkeypatch):
    """A chain in which each text resembles only its neighbours, with tiny tiles."""
    monkeypatch.setattr(near_copies, "TILE", 3)
    monkeypatch.setattr(near_copies, "CROWDED", 2)
    words = [f"w{i}" for i in range(400)]
    chain = [" ".join(words[k * 10 : k * 10 + 200]) for k in range(12)]
    order = random.Random(1).sample(range(12), 12)
    docs = spark.createDataFrame([(i, chain[k]) for i, k in enumerate(order)], "doc_id long, text string")
    assert {r.component_id for r in near_copies.near_copy_groups(docs).collect()} == {0}


def _without_repeats(texts, length):
    raw = [(i, (t or "").encode()) for i, t in texts]
    found = Counter(b[k : k + length] for _, b in raw for k in range(len(b) - length + 1))
    expected = Counter()
    for i, b in raw:
        gone = bytearray(len(b))
        for k in range(len(b) - length + 1):
            if found[b[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        kept = bytes(x for x, g in zip(b, gone) if not g)
        expected[i, len(b), (b"\0" + gone).count(b"\0\1"), kept] += 1
    return expected


@pytest.mark.parametrize("length", [60, 400])
def test_repeat_removal(docs, texts, empty, length):
    out = repeats.remove_repeats(docs, length).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_spans, bytes(r.kept)) for r in out) == _without_repeats(texts, length)
    assert repeats.remove_repeats(empty, length).count() == 0


def test_pieces_with_much_text_are_never_sorted_in_one_task(docs, texts, monkeypatch):
    def no_sorting(length):
        def refuse(batches):
            for batch in batches:
                assert not batch.num_rows
                yield batch

        return refuse

    monkeypatch.setattr(repeats, "SORT_BYTES", 0)
    monkeypatch.setattr(repeats, "sort_parts", no_sorting)
    out = repeats.remove_repeats(docs, 60).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_spans, bytes(r.kept)) for r in out) == _without_repeats(texts, 60)


def test_a_licence_line_in_many_surroundings(spark, monkeypatch):
    """Made-up texts around one passage, some sharing more text beside it, with few of them sorted at a time."""
    rng = random.Random(12)
    licence, beside = _prose(rng, 14), _prose(rng, 12)
    rows = []
    for i in range(60):
        before, after = _prose(rng, rng.randint(0, 20)), _prose(rng, rng.randint(0, 20))
        rows.append((i, f"{before} {beside[: 9 * (i % 4)]} {licence} {beside[: 7 * (i % 3)]}{after}"))
    monkeypatch.setattr(repeats, "SORT_BYTES", 2_000)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    for length in (60, 90):
        out = repeats.remove_repeats(frame, length).collect()
        assert Counter((r.doc_id, r.n_bytes, r.n_spans, bytes(r.kept)) for r in out) == _without_repeats(rows, length)
        assert any(r.n_spans for r in out)


def test_only_texts_with_repeats_move(spark):
    texts = spark.range(3000).selectExpr("if(id = 7, null, id) AS doc_id", "concat('text ', id) AS text", "id * id AS text_hash")
    listed = texts.where("text_hash % 50 = 49").selectExpr("doc_id AS id", "text_hash AS hash")
    needed, others = (set(part.toPandas()["text_hash"]) for part in repeats._needed(texts, listed))
    expected = {i * i for i in range(3000) if i * i % 50 == 49}
    assert needed >= expected and len(needed) <= len(expected) + 5
    assert not needed & others and len(needed) + len(others) == 3000
    assert 49 in needed


def test_suffix_order():
    data = bytes(random.Random(2).choices(b"ab", k=3000)) + b"ab" * 300
    at = np.arange(len(data) - 50)
    order = repeats.SuffixSorter(data, 50).sort(at)
    cut = [data[i : i + 50] for i in order]
    assert cut == sorted(cut)


def test_a_passage_in_many_surroundings_is_sorted_in_little_memory():
    """Made-up parts around one passage, sorted together."""
    rng = random.Random(13)
    passage = _prose(rng, 150)
    parts = [f"{_prose(rng, 40)} {passage} {_prose(rng, 40)}".encode() for _ in range(400)]
    columns = [1] * 400, [1] * 400, range(400), [0] * 400, parts
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["filed", "piece", "region", "begin", "part"])
    tracemalloc.start()
    (found,) = repeats.sort_parts(400)(iter([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(found["region"].to_pylist()) == set(range(400))
    assert peak < 100 * sum(map(len, parts))


def test_packing_holds_every_token_once(spark, docs, texts, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts}
    pieces = packing.pack_documents(docs.dropDuplicates(["doc_id"]), path, window=256).collect()
    windows: dict[int, list] = {}
    for p in pieces:
        part = np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4").tobytes()
        assert zlib.crc32(part) == p.ids_crc32 and p.doc_tokens == len(ids[p.doc_id])
        windows.setdefault(p.sequence_id, []).append(p)
    for i, expected in ids.items():
        spans = sorted((p.start, p.length) for p in pieces if p.doc_id == i)
        assert [s for s, _ in spans] == [0, *np.cumsum([n for _, n in spans])[:-1]]
        assert sum(n for _, n in spans) == len(expected)
    for held in windows.values():
        held.sort(key=lambda p: p.offset)
        fill = sum(p.length for p in held)
        assert [p.offset for p in held] == [0, *np.cumsum([p.length for p in held])[:-1]]
        assert fill <= held[0].sequence_length <= 256 and held[0].sequence_length.bit_count() == 1
    assert packing.pack_documents(empty, path).count() == 0


def test_word_by_word_ids_equal_whole_text_ids():
    """Short strings made up for the test, with accents, marks and special tokens' names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    words, pick = packing.word_ids(path), random.Random(5)
    parts = [*"éÀÞÿßö×÷\u0301\u0308abcXYZ'.,;:!?-_<|>&$5 \n\t世", "'ve", "<|endoftext|>"]
    for _ in range(5_000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 12)))
        expected = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text), "<u4").tolist() == expected, text


def test_word_base_line_and_proper_probabilities(docs, texts, empty):
    tokens = [(i, [*WORD.findall((t or "").translate(LOWER)), None]) for i, t in texts]
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in texts}
    counts = Counter(w for i, ws in tokens if not held[i] for w in ws)
    n, v = sum(counts.values()), len(counts)
    expected = sorted(
        (i, held[i], len(ws), sum(counts[w] > 0 for w in ws), n, sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws))
        for i, ws in tokens
    )
    rows = sorted(scoring.score_documents(docs, frequent=50).collect())
    for row, want in zip(rows, expected, strict=True):
        assert tuple(row)[:5] == want[:5]
        assert math.isclose(row.base_score, want[5], rel_tol=1e-9)
        assert row.score < 0
    assert scoring.score_documents(empty).count() == 0


def test_byte_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    depth, context, byte, n = [0] * 9, [0] * 9, [*range(97, 106)], rng.integers(1, 90, 9).tolist()
    for first in (97, 98):
        depth, context, byte, n = depth + [1] * 5, context + [first] * 5, byte + [*range(97, 102)], n + [3, 0, 7, 1, 2]
    model = scoring.build_model(*(np.array(x) for x in (depth, context, byte, n)))
    assert np.allclose((10.0 ** model.cost[1:].astype(float)).sum(1), 1, atol=1e-4)


def _tree_probability(texts, text):
    """Log10 probability of a training text, from trees of all contexts of 2 to 6 bytes."""
    pairs: dict[tuple, list[int]] = {}

    def path(data, i, bit):
        return [(data[i - d : i], bit, data[i] >> (8 - bit)) for d in range(2, 7)]

    for data in texts:
        for i in range(6, len(data)):
            for bit in range(8):
                for node in path(data, i, bit):
                    pairs.setdefault(node, [0, 0])[data[i] >> (7 - bit) & 1] += 1
    deeper: dict[tuple, set] = {}
    for context, bit, prefix in pairs:
        if len(context) > 2:
            deeper.setdefault((context[1:], bit, prefix), set()).add((context, bit, prefix))

    def alone(node):
        a, b = pairs[node]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    @functools.cache
    def split(node):
        return sum(whole(x) for x in deeper[node])

    @functools.cache
    def whole(node):
        return alone(node) if len(node[0]) == 6 else np.logaddexp(alone(node), split(node)) - math.log(2)

    total = 0.0
    for i in range(6, len(text)):
        for bit in range(8):
            chance, share, side = 0.0, 1.0, text[i] >> (7 - bit) & 1
            for node in path(text, i, bit):
                weight = 1.0 if len(node[0]) == 6 else math.exp(alone(node) - math.log(2) - whole(node))
                chance += share * weight * (pairs[node][side] + 0.5) / (sum(pairs[node]) + 1)
                share *= 1 - weight
            total += math.log10(chance)
    return total


@pytest.mark.parametrize("in_memory", [0, 40, 1 << 22])
def test_every_context_counts_however_rare(spark, in_memory):
    rng = random.Random(14)
    rows = [(i, _prose(rng, 25)) for i in range(12)] + [(12, "Only here: zyx, zyx."), (13, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    padded = {i: bytes(6) + t.translate(LOWER).encode() + bytes(1) for i, t in rows if zlib.crc32(str(i).encode()) % 5 != 1}
    found = {r.doc_id: r.score for r in scoring.score_documents(frame, grams_in_memory=in_memory).collect()}
    assert len(found) == len(rows) and all(score < 0 for score in found.values())
    for i, text in padded.items():
        assert math.isclose(found[i], _tree_probability(padded.values(), text), rel_tol=1e-5)


def test_bytes_after_any_context_sum_to_one():
    """After contexts that the training text has in full, in part and not at all."""
    grams = scoring._grams([b"banana bandana", b"bananas and bands"])[0]
    contexts = [*np.unique(grams >> 8), *(int.from_bytes(x[::-1]) for x in (b"xxxxan", b"qbanan", b"qqqqqn", b"qqqqqq"))]
    keys = np.array([c << 8 | b for c in sorted(contexts) for b in range(256)], np.int64)
    n = np.array([np.sum(grams == k) for k in keys])
    last, byte = grams >> 48, grams & 255
    depth = np.repeat([0, 1], len(grams))
    pairs, count = np.unique(np.stack((depth, np.concatenate((0 * last, last)), np.tile(byte, 2))), axis=1, return_counts=True)
    cost = scoring.gram_costs(keys, n, scoring.build_model(*pairs, count).shares())
    assert np.allclose((10**cost).reshape(-1, 256).sum(1), 1, atol=1e-6)


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(11)
    items = [(i, _prose(rng, 40)) for i in range(60)]
    docs = []
    for i, text in items:
        edited = list(text)
        for _ in range(len(text) // 10):
            edited[rng.randrange(len(edited))] = rng.choice(["", "q", "zz"])
        docs.append((i, f"{_prose(rng, 60)} {''.join(edited)} {_prose(rng, 60)}"))
    docs += [(1000 + i, _prose(rng, 200)) for i in range(60)] + [(2000, None), (2001, "")]
    found = decontaminate.find_items(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([*items, (99, None), (98, "")], "item_id long, text string"),
    ).collect()
    assert all(r.doc_id == r.item_id for r in found)
    assert len(found) >= 54


def test_items_without_their_first_characters_are_found_at_the_start_of_any_text():
    rng = random.Random(12)
    items = [(i, _prose(rng, 20)) for i in range(60)]
    (index,) = decontaminate.index_items(items)
    for cut in (1, 3):
        texts = [f"{text[cut:]} {_prose(rng, 60)}".encode() for _, text in items]
        found = decontaminate._matches(index, texts, 0.2)
        assert sorted(found) == [(i, i, cut) for i, _ in items]


def test_exact_copies_of_short_items_are_found_at_every_position():
    rng = random.Random(13)
    items = [(n, "".join(rng.choices("abcdefghij ", k=n))) for n in [1, 3, 5, 9, *range(14, 100)]]
    missed = []
    for item_id, text in items:
        texts = [b"#" * (32 + k) + text.encode() + b"#" * 40 for k in range(16)]
        (index,) = decontaminate.index_items([(item_id, text)])
        exact = {d for d, _, distance in decontaminate._matches(index, texts, 0.2) if distance == 0}
        missed += [(item_id, k) for k in range(16) if k not in exact]
    assert not missed


def test_edit_distance():
    assert decontaminate.edit_distance_within("kitten", "a sitting cat") == 2
    assert decontaminate.edit_distance_within("abc", "xxabcxx") == 0
    assert decontaminate.edit_distance_within("abc", "") == 3


# Addresses and numbers below are invented.
PRIVATE = "Write to jo.x@mail.example.com or +1 (017) 555-7713, host 10.0.0.7, not 300.1.1.1; card 4111 1111 1111 1111"


def test_personal_data(spark, empty):
    labelled = spark.createDataFrame(personal_data.labelled_examples(), "text string, kind int, start int, end int")
    docs = spark.createDataFrame([(1, PRIVATE), (2, None), (3, "né 4111111111111112 x"), (4, "in 1998")], "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs, labelled).collect()}
    strict = [s for s in rows[1].spans.split(",") if PRIVATE.find("300.1") != int(s.split(":")[1])]
    found = [PRIVATE[int(a) : int(b)] for _, a, b in (s.split(":") for s in strict)]
    assert found == ["jo.x@mail.example.com", "+1 (017) 555-7713", "10.0.0.7", "4111 1111 1111 1111"]
    assert (rows[1].n_email, rows[1].n_ip, rows[1].n_card, rows[1].n_phone) == (1, 1, 1, 1)
    assert rows[2].spans == "" and rows[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert rows[3].n_card == 0 and rows[3].spans == "card:3:19"
    assert rows[4].spans == ""
    assert personal_data.find_personal_data(empty, labelled).count() == 0


def test_random_field_on_held_out_examples():
    rows = personal_data.labelled_examples()
    field = personal_data.train([(t, [(a, k, b)] if k >= 0 else []) for t, k, a, b in rows])
    held_out = personal_data.labelled_examples(300, seed=99)
    found = personal_data.field_spans(field, [t for t, *_ in held_out])
    right = sum(f == ([(a, k, b)] if k >= 0 else []) for f, (_, k, a, b) in zip(found, held_out, strict=True))
    assert right >= 285


PLAIN_PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def _passes(kind, found):
    if kind == 1:
        return max(map(int, found.split("."))) <= 255
    digits = [int(c) for c in found if c.isdigit()]
    if kind == 2:
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == 0 or 9 <= len(digits) <= 15


def test_strict_patterns_on_random_texts():
    rng = random.Random(8)
    pieces = ["a", "Z", "0", "1", "25", "4111111111111111", ".", ".", "@", "@", "_", "-", " ", "+", "%", "(", "é", "\n", "a@b.c", "1.2.3.4"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 25)))
        plain = [
            (m.start(), k, m.end()) for k, p in enumerate(PLAIN_PATTERNS) for m in re.finditer(p, text) if _passes(k, m[0])
        ]
        assert personal_data.strict_spans(text) == sorted(plain), text


def test_personal_data_in_long_runs_and_between_words():
    rows = personal_data.labelled_examples()
    field = personal_data.train([(t, [(a, k, b)] if k >= 0 else []) for t, k, a, b in rows])
    long = ["7" * 1_000_000, "x" * 1_000_000 + " a@b", "5 " * 20_000, *["12"] * 300]
    start = time.monotonic()
    assert [personal_data.strict_spans(t) for t in long] == [[]] * len(long)
    assert time.monotonic() - start < 5
    assert len(personal_data.field_spans(field, long)) == len(long)
    rng = random.Random(5)
    number = lambda: "".join(rng.choices("0123456789-", k=rng.randint(3, 12)))
    # Made-up texts of numbers between ordinary words; no span may cover such a word.
    texts = [" ".join(rng.choice([number(), "word"]) for _ in range(12)) for _ in range(2000)]
    for text, spans in zip(texts, personal_data.field_spans(field, texts), strict=True):
        assert not [text[a:b] for a, _, b in spans if "word" in text[a:b]]
