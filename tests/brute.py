"""Plain-Python versions of every job, written from the job descriptions.

They loop over rows one by one, with no Spark, and serve as the expected
answers in the tests.  They share no code with the library.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import regex

ASCII_WS = "".join(chr(c) for c in range(33))
BREAKS = "\n\x0b\x0c\r\x85\u2028\u2029"
BREAK_RE = re.compile("\r\n|[\n\x0b\x0c\r\x85\u2028\u2029]")
NON_WORD = regex.compile(r"[^\p{L}\p{N}_]+")
PLACEHOLDER = "No 5-letter words found"


def ustrip(s):
    return None if s is None else s.strip()


def astrip(s):
    return None if s is None else s.strip(ASCII_WS)


def uname(s):
    s = ustrip(s)
    return s if s else None


def aname(s):
    s = astrip(s)
    return s if s else None


def genre(s):
    return (s or "").strip().lower()


def agenre(s):
    return (s or "").strip(ASCII_WS).lower()


def word_count(lyrics):
    return (lyrics or "").count(" ") + 1


def word_count_trimmed(lyrics):
    return astrip(lyrics or "").count(" ") + 1


def lf_lines(lyrics):
    return (lyrics or "").count("\n") + 1


def line_count(lyrics):
    s = astrip(lyrics or "")
    body = s.rstrip(BREAKS)
    if s and not body:
        return 0
    return len(BREAK_RE.findall(body)) + 1


def words(text):
    return [w for w in NON_WORD.split(text) if w]


def tokens(lyrics):
    return [w for w in words((lyrics or "").lower()) if len(w) == 5]


def ascii_tokens(lyrics):
    return [w for w in words(astrip(lyrics or "").lower()) if re.fullmatch("[a-z]{5}", w)]


# --- feature lists ---------------------------------------------------------


class Bad(ValueError):
    pass


_JSON_WS = " \t\n\r"
_NUM = re.compile(r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?")
_ESC = {'"': '"', "\\": "\\", "/": "/", "b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}


def parse_scalar_array(t, single):
    """Parse a JSON array of scalars; raise Bad if it does not read."""
    i, n = 0, len(t)

    def ws():
        nonlocal i
        while i < n and t[i] in _JSON_WS:
            i += 1

    def string(q):
        nonlocal i
        i += 1
        out = []
        while True:
            if i >= n:
                raise Bad("open string")
            c = t[i]
            if c == q:
                i += 1
                return "".join(out)
            if ord(c) < 0x20:
                raise Bad("control character")
            if c == "\\":
                if i + 1 >= n:
                    raise Bad("bad escape")
                e = t[i + 1]
                if e in _ESC:
                    out.append(_ESC[e])
                    i += 2
                elif e == "'" and single:
                    out.append("'")
                    i += 2
                elif e == "u" and re.fullmatch("[0-9A-Fa-f]{4}", t[i + 2 : i + 6] or ""):
                    out.append(chr(int(t[i + 2 : i + 6], 16)))
                    i += 6
                else:
                    raise Bad("bad escape")
            else:
                out.append(c)
                i += 1

    ws()
    if i >= n or t[i] != "[":
        raise Bad("not an array")
    i += 1
    ws()
    items = []
    if i < n and t[i] == "]":
        i += 1
    else:
        while True:
            ws()
            if i >= n:
                raise Bad("open array")
            c = t[i]
            if c == '"' or (c == "'" and single):
                items.append(string(c))
            elif t.startswith("true", i):
                items.append("true")
                i += 4
            elif t.startswith("false", i):
                items.append("false")
                i += 5
            elif t.startswith("null", i):
                items.append(None)
                i += 4
            else:
                m = _NUM.match(t, i)
                if not m or m.end() == i:
                    raise Bad("bad value")
                items.append(m.group(0))
                i = m.end()
            ws()
            if i < n and t[i] == ",":
                i += 1
                continue
            if i < n and t[i] == "]":
                i += 1
                break
            raise Bad("missing comma")
    ws()
    if i != n:
        raise Bad("trailing text")
    return items


def literal(features):
    """(featured, malformed) under the literal reading."""
    if features is None:
        return [], False
    s = features.strip()
    if not (s.startswith("{") and s.endswith("}")):
        return [], False
    try:
        items = parse_scalar_array(s.replace("{", "[").replace("}", "]"), True)
    except Bad:
        return None, True
    out = []
    for x in items:
        if x is None:
            continue
        x = x.strip()
        if x:
            out.append(x)
    return out, False


def split(features):
    s = astrip(features or "")
    if not (len(s) >= 2 and s.startswith("{") and s.endswith("}")):
        return []
    out = []
    for p in s[1:-1].split(","):
        p = astrip(p)
        if p.startswith('"'):
            p = p[1:]
        if p.endswith('"'):
            p = p[:-1]
        if p:
            out.append(p)
    return out


def json_list(features):
    if features is None or features == "":
        return []
    try:
        items = parse_scalar_array(features.replace("{", "[").replace("}", "]"), False)
    except Bad:
        return None
    return [None if x is None else x.strip('"') for x in items]


def feats(features, dialect):
    if dialect == "literal":
        return literal(features)[0]
    if dialect == "split":
        return split(features)
    return json_list(features)


# --- ranking ---------------------------------------------------------------


def key_asc(v):
    """Sort key: code-point order with None last."""
    return (v is None, "" if v is None else v)


def best(counter):
    """(key, n) with the largest n; ties to the smallest key, None last."""
    if not counter:
        return None
    return min(counter.items(), key=lambda kv: (-kv[1], key_asc(kv[0])))


def ranked(counter, k):
    items = sorted(counter.items(), key=lambda kv: (-kv[1], key_asc(kv[0])))[:k]
    return [(i + 1, a, n) for i, (a, n) in enumerate(items)]


# --- jobs over song_records rows ------------------------------------------


def main_counts(rows):
    return Counter(n for n in (uname(r["main_artist"]) for r in rows) if n is not None)


def most_common_artist(rows):
    b = best(main_counts(rows))
    return [b] if b else []


def role_counts(rows, dialect):
    main_fn = uname if dialect == "literal" else aname
    c = Counter()
    for r in rows:
        m = main_fn(r["main_artist"])
        if m is not None:
            c[("main", m)] += 1
            c[("overall", m)] += 1
        for f in feats(r["features"], dialect) or []:
            c[("feature", f)] += 1
            c[("overall", f)] += 1
    return c


def top_by_role(rows, dialect):
    c = role_counts(rows, dialect)
    out = []
    for role in ("main", "feature", "overall"):
        b = best(Counter({a: n for (ro, a), n in c.items() if ro == role}))
        if b:
            out.append((role, b[0], b[1]))
    return out


def combined_counts(rows):
    """{name: (main, feature)}; a NULL featured name is its own group."""
    main = Counter(r["main_artist"] for r in rows if r["main_artist"] is not None)
    feat = Counter()
    for r in rows:
        for f in json_list(r["features"]) or []:
            feat[f] += 1
    out = {a: (main.get(a, 0), feat.get(a, 0)) for a in set(main) | set(feat)}
    return main, feat, out


def artist_summary(rows):
    main, feat, combined = combined_counts(rows)
    overall = Counter({a: m + f for a, (m, f) in combined.items()})
    bm, bf, bo = best(main), best(feat), best(overall)
    return [
        (
            bm[0] if bm else None,
            bm[1] if bm else None,
            bf[0] if bf else None,
            bf[1] if bf else None,
            bo[0] if bo else None,
            bo[1] if bo else None,
        )
    ]


def genre_word_counts(rows, drop=("verse",)):
    c = Counter()
    for r in rows:
        g = genre(r["genre"])
        for w in tokens(r["lyrics"]):
            if w not in drop:
                c[(g, w)] += 1
    return c


def genre_top_word_by_frequency(rows):
    c = genre_word_counts(rows)
    genres = {genre(r["genre"]) for r in rows}
    out = []
    for g in genres:
        b = best(Counter({w: n for (gg, w), n in c.items() if gg == g}))
        out.append((g, b[0], b[1]) if b else (g, PLACEHOLDER, 0))
    return out


def song_vote(lyrics, drop=("verse",)):
    c = Counter(w for w in ascii_tokens(lyrics) if w not in drop)
    return best(c)


def genre_word_votes(rows, listed):
    c = Counter()
    for r in rows:
        g = agenre(r["genre"])
        if g not in listed:
            continue
        v = song_vote(r["lyrics"])
        if v:
            c[(g, v[0])] += 1
    return c


def genre_top_word_by_votes(rows, listed):
    c = genre_word_votes(rows, listed)
    out = []
    for g in {g for g, _ in c}:
        b = best(Counter({w: n for (gg, w), n in c.items() if gg == g}))
        out.append((g, b[0], b[1]))
    return out


def longest(rows, title_fn, metric_fn):
    cands = [(title_fn(r["title"]), metric_fn(r["lyrics"])) for r in rows]
    if not cands:
        return []
    return [min(cands, key=lambda tm: (-tm[1], key_asc(tm[0])))]


def collab_links(rows):
    """(main, other) pairs per row: distinct featured names other than main."""
    out = []
    for r in rows:
        m = uname(r["main_artist"])
        if m is None:
            continue
        fs = literal(r["features"])[0] or []
        others = []
        for f in fs:
            if f != m and f not in others:
                others.append(f)
        out.append((m, others))
    return out


def components(rows):
    adj = defaultdict(set)
    for m, others in collab_links(rows):
        for o in others:
            adj[m].add(o)
            adj[o].add(m)
    seen, out = set(), []
    for start in sorted(adj):
        if start in seen:
            continue
        comp, stack = [], [start]
        seen.add(start)
        while stack:
            v = stack.pop()
            comp.append(v)
            for u in adj[v]:
                if u not in seen:
                    seen.add(u)
                    stack.append(u)
        root = min(comp)
        out += [(v, root, len(comp)) for v in comp]
    return out


def hops(rows):
    adj = defaultdict(set)
    for m, others in collab_links(rows):
        for o in others:
            adj[m].add(o)
            adj[o].add(m)
    src = most_common_artist(rows)
    if not src:
        return []
    s = src[0][0]
    dist = {s: 0}
    frontier = [s]
    while frontier:
        nxt = []
        for v in frontier:
            for u in adj[v]:
                if u not in dist:
                    dist[u] = dist[v] + 1
                    nxt.append(u)
        frontier = nxt
    return list(dist.items())


def pagerank(rows, d=0.85, iters=500):
    w = Counter()
    for m, others in collab_links(rows):
        for o in others:
            w[(m, o)] += 1
    nodes = sorted({u for u, _ in w} | {v for _, v in w})
    if not nodes:
        return []
    n = len(nodes)
    out_w = Counter()
    for (u, _), x in w.items():
        out_w[u] += x
    s = {v: 1.0 / n for v in nodes}
    for _ in range(iters):
        dangling = sum(s[v] for v in nodes if out_w[v] == 0)
        nxt = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for (u, v), x in w.items():
            nxt[v] += d * s[u] * x / out_w[u]
        s = nxt
    return list(s.items())


def cosine_top3(rows, min_rows=20):
    vec = defaultdict(Counter)
    nrows = Counter()
    for r in rows:
        a = uname(r["main_artist"])
        if a is None:
            continue
        nrows[a] += 1
        vec[a].update(tokens(r["lyrics"]))
    elig = [a for a in nrows if nrows[a] >= min_rows and vec[a]]
    norm = {a: math.sqrt(sum(v * v for v in vec[a].values())) for a in elig}
    out = []
    for a in elig:
        sims = []
        for b in elig:
            if b == a:
                continue
            dot = sum(x * vec[b].get(t, 0) for t, x in vec[a].items())
            sims.append((dot / (norm[a] * norm[b]), b))
        sims.sort(key=lambda sb: (-sb[0], sb[1]))
        out += [(a, i + 1, b, s) for i, (s, b) in enumerate(sims[:3])]
    return out


def latest_by_song(rows):
    latest = {}
    for r in rows:
        cur = latest.get(r["song_id"])
        if cur is None or r["scraped_at"] > cur["scraped_at"]:
            latest[r["song_id"]] = r
    return latest


def jaccard_pairs(rows, threshold=0.8, min_words=20):
    sets = {}
    for sid, r in latest_by_song(rows).items():
        ws = set(words((r["lyrics"] or "").lower()))
        if len(ws) >= min_words:
            sets[sid] = ws
    ids = sorted(sets)
    out = []
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            inter = len(sets[a] & sets[b])
            j = inter / len(sets[a] | sets[b])
            if j >= threshold:
                out.append((a, b, j))
    return out


# --- dump files ------------------------------------------------------------


def merge_lines(lines):
    """Quote-balance merger over one file's lines in order.

    Returns (record_no, first_line_no, record, open_at_end) tuples.
    """
    out, buf, first, inside, n = [], [], None, False, 0
    for line_no, line in lines:
        if not buf:
            first = line_no
        buf.append(line + "\n")
        if line.count('"') % 2 == 1:
            inside = not inside
        if not inside:
            n += 1
            out.append((n, first, "".join(buf).strip(ASCII_WS), False))
            buf = []
    if buf:
        out.append((n + 1, first, "".join(buf).strip(ASCII_WS), True))
    return out


def parse_record(record):
    """The first CSV record of a text: (fields, fault) with fault None when fine."""
    i, n, fields = 0, len(record), []
    if record == "":
        return None, "empty"
    while True:
        if i < n and record[i] == '"':
            i += 1
            val = []
            while True:
                if i >= n:
                    return None, "open_quote"
                if record[i] == '"':
                    if i + 1 < n and record[i + 1] == '"':
                        val.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                val.append(record[i])
                i += 1
            while i < n and record[i] in " \t":
                i += 1
            if i < n and record[i] not in ",\n":
                return None, "text_after_quote"
            fields.append("".join(val))
        else:
            j = i
            while i < n and record[i] not in ",\n":
                i += 1
            fields.append(record[j:i])
        if i < n and record[i] == ",":
            i += 1
            continue
        return fields, None


def line_number(text, at):
    return len(re.findall(r"\r\n|\n|\r", text[:at])) + 1


def parse_csv_text(text):
    """Multi-line CSV of one whole file: (good field lists, bad (first line, record, reason))."""
    i, n = 0, len(text)
    good, bad = [], []
    while i < n:
        start = i
        fields, malformed = [], False
        while True:
            if i < n and text[i] == '"':
                i += 1
                val = []
                closed = False
                while i < n:
                    if text[i] == '"':
                        if i + 1 < n and text[i + 1] == '"':
                            val.append('"')
                            i += 2
                            continue
                        i += 1
                        closed = True
                        break
                    val.append(text[i])
                    i += 1
                if not closed:
                    bad.append((line_number(text, start), text[start:], "unterminated"))
                    return good, bad
                f = "".join(val)
                while i < n and text[i] not in ",\r\n":
                    if text[i] not in " \t":
                        malformed = True
                    i += 1
            else:
                j = i
                while i < n and text[i] not in ",\r\n":
                    i += 1
                f = text[j:i]
            fields.append(f)
            if i < n and text[i] == ",":
                i += 1
                continue
            if i < n and text[i] == "\r" and i + 1 < n and text[i + 1] == "\n":
                i += 2
            elif i < n:
                i += 1
            break
        if fields == [""]:
            continue
        if malformed:
            record = re.sub(r"(\r\n|\n|\r)\Z", "", text[start:i])
            bad.append((line_number(text, start), record, "text_after_quote"))
            continue
        good.append(fields)
    return good, bad
