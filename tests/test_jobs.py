"""Every table job against its plain-Python version on three inputs.

The inputs are rows built here (with odd rows), the small table with
nulls and repeats, and the sf0.01 table.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import brute
import pytest
from song_rows import read_rows

from songbook.plans import artists, features, lengths, tables, words

LISTED = {"rock", "pop", "country", "misc"}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def same(df, expected):
    exp = sorted((tuple(_norm(x) for x in r) for r in expected), key=repr)
    assert rows_of(df) == exp


@pytest.fixture(scope="module")
def rows(data_dir):
    return read_rows(data_dir)


def test_most_common_artist(spark, data_dir, rows):
    same(artists.most_common_artist(spark, data_dir), brute.most_common_artist(rows))


def test_main_artist_counts(spark, data_dir, rows):
    same(artists.main_artist_counts(spark, data_dir), brute.main_counts(rows).items())


def test_top_k_main_artists(spark, data_dir, rows):
    same(artists.top_k_main_artists(spark, data_dir), brute.ranked(brute.main_counts(rows), 10))


def test_top_artists_by_role(spark, data_dir, rows):
    same(artists.top_artists_by_role(spark, data_dir), brute.top_by_role(rows, "literal"))


def test_top_artists_by_role_split(spark, data_dir, rows):
    same(artists.top_artists_by_role_split(spark, data_dir), brute.top_by_role(rows, "split"))


def test_artist_role_counts(spark, data_dir, rows):
    c = brute.role_counts(rows, "split")
    same(artists.artist_role_counts(spark, data_dir), [(r, a, n) for (r, a), n in c.items()])


def test_top_k_artists_by_role(spark, data_dir, rows):
    c = brute.role_counts(rows, "literal")
    exp = []
    for role in ("main", "feature", "overall"):
        exp += [(role, k, a, n) for k, a, n in brute.ranked(Counter({a: n for (r, a), n in c.items() if r == role}), 5)]
    same(artists.top_k_artists_by_role(spark, data_dir), exp)


def test_artist_credits(spark, data_dir, rows):
    exp = []
    for r in rows:
        m = brute.aname(r["main_artist"])
        if m is not None:
            exp += [(r["song_id"], m, "main"), (r["song_id"], m, "overall")]
        for f in brute.split(r["features"]):
            exp += [(r["song_id"], f, "feature"), (r["song_id"], f, "overall")]
    same(artists.artist_credits(spark, data_dir), exp)


def test_overall_artist_counts(spark, data_dir, rows):
    c = brute.role_counts(rows, "literal")
    names = {a for (_, a) in c}
    exp = [(a, c[("main", a)], c[("feature", a)], c[("main", a)] + c[("feature", a)]) for a in names]
    same(artists.overall_artist_counts(spark, data_dir), exp)


def test_combine_artist_counts(spark, data_dir, rows):
    _, _, combined = brute.combined_counts(rows)
    same(artists.combine_artist_counts(spark, data_dir), [(a, m, f, m + f) for a, (m, f) in combined.items()])


def test_artist_summary(spark, data_dir, rows):
    same(artists.artist_summary(spark, data_dir), brute.artist_summary(rows))


def test_featured_artist_counts(spark, data_dir, rows):
    c = Counter()
    for r in rows:
        for d in ("literal", "split", "json"):
            for f in brute.feats(r["features"], d) or []:
                c[(d, f)] += 1
    same(features.featured_artist_counts(spark, data_dir), [(d, a, n) for (d, a), n in c.items()])


def test_count_malformed_features(spark, data_dir, rows):
    same(features.count_malformed_features(spark, data_dir), [(sum(brute.literal(r["features"])[1] for r in rows),)])


def test_song_features(spark, data_dir, rows):
    same(features.song_features_literal(spark, data_dir), [(r["song_id"], *brute.literal(r["features"])) for r in rows])
    same(features.song_features_split(spark, data_dir), [(r["song_id"], brute.split(r["features"])) for r in rows])
    same(features.song_features_json(spark, data_dir), [(r["song_id"], brute.json_list(r["features"])) for r in rows])


def test_feature_dialect_diff(spark, data_dir, rows):
    exp = []
    for r in rows:
        lit, sp, js = brute.literal(r["features"])[0], brute.split(r["features"]), brute.json_list(r["features"])
        if not (lit == sp == js):
            exp.append((r["song_id"], r["features"], lit, sp, js))
    same(features.feature_dialect_diff(spark, data_dir), exp)


def test_collaboration_pairs(spark, data_dir, rows):
    c = Counter()
    for m, others in brute.collab_links(rows):
        for o in others:
            c[(m, o)] += 1
    same(artists.collaboration_pairs(spark, data_dir), [(m, o, n) for (m, o), n in c.items()])


def test_co_featured_pairs(spark, data_dir, rows):
    c = Counter()
    for r in rows:
        names = sorted(set(brute.literal(r["features"])[0] or []))
        for i, a in enumerate(names):
            for b in names[i + 1 :]:
                c[(a, b)] += 1
    same(artists.co_featured_pairs(spark, data_dir), [(a, b, n) for (a, b), n in c.items()])


def test_artist_collaborator_counts(spark, data_dir, rows):
    partners, songs = defaultdict(set), Counter()
    for m, others in brute.collab_links(rows):
        if others:
            songs[m] += 1
        for o in others:
            partners[m].add(o)
            partners[o].add(m)
            songs[o] += 1
    same(artists.artist_collaborator_counts(spark, data_dir), [(a, len(p), songs[a]) for a, p in partners.items()])


def test_self_credited_songs(spark, data_dir, rows):
    exp = []
    for r in rows:
        m = brute.uname(r["main_artist"])
        t = (brute.literal(r["features"])[0] or []).count(m) if m else 0
        if t:
            exp.append((r["song_id"], m, t))
    same(artists.self_credited_songs(spark, data_dir), exp)


def test_artist_song_stats(spark, data_dir, rows):
    g = defaultdict(list)
    for r in rows:
        a = brute.uname(r["main_artist"])
        if a:
            g[a].append(r)
    exp = [
        (
            a,
            len(rs),
            len({r["song_id"] for r in rs}),
            sum(brute.word_count(r["lyrics"]) for r in rs),
            max(brute.word_count(r["lyrics"]) for r in rs),
            min(r["scraped_at"] for r in rs),
            max(r["scraped_at"] for r in rs),
        )
        for a, rs in g.items()
    ]
    same(artists.artist_song_stats(spark, data_dir), exp)


def test_top_artists_per_genre_and_profile(spark, data_dir, rows):
    c = Counter()
    for r in rows:
        a = brute.uname(r["main_artist"])
        if a:
            c[(brute.genre(r["genre"]), a)] += 1
    exp = []
    for g in {g for g, _ in c}:
        exp += [(g, k, a, n) for k, a, n in brute.ranked(Counter({a: n for (gg, a), n in c.items() if gg == g}), 3)]
    same(artists.top_artists_per_genre(spark, data_dir), exp)
    prof = []
    for a in {a for _, a in c}:
        per = Counter({g: n for (g, aa), n in c.items() if aa == a})
        bg, bn = brute.best(per)
        prof.append((a, sum(per.values()), len(per), bg, bn))
    same(artists.artist_genre_profile(spark, data_dir), prof)


def test_shared_titles_and_variants(spark, data_dir, rows):
    t = defaultdict(list)
    for r in rows:
        title, a = brute.ustrip(r["title"]), brute.uname(r["main_artist"])
        if title and a:
            t[title].append(a)
    same(artists.shared_titles(spark, data_dir), [(k, len(set(v)), len(v)) for k, v in t.items() if len(set(v)) >= 2])
    per = Counter(r["main_artist"] for r in rows if r["main_artist"] is not None)
    folded = defaultdict(set)
    for v in per:
        f = v.strip().lower()
        if f:
            folded[f].add(v)
    exp = [(f, v, per[v]) for f, vs in folded.items() if len(vs) >= 2 for v in vs]
    same(artists.artist_name_variants(spark, data_dir), exp)


def test_reports(spark, data_dir, rows):
    mc = brute.most_common_artist(rows)
    exp = [(1, f"Total Records Processed: {len(rows)}")]
    if mc:
        exp.append((2, f"Most Common Artist: {mc[0][0]} ({mc[0][1]} songs)"))
    same(artists.artist_report(spark, data_dir), exp)
    labels = {"main": (2, "Most Common Main Artist: %s (%d songs)"),
              "feature": (3, "Most Common Featured Artist: %s (%d features)"),
              "overall": (4, "Most Common Artist Overall: %s (%d appearances)")}
    exp = [(1, f"Total Records Processed: {len(rows)}")]
    for role, a, n in brute.top_by_role(rows, "literal"):
        exp.append((labels[role][0], labels[role][1] % (a, n)))
    same(artists.overall_artist_report(spark, data_dir), exp)
    pairs = sorted(brute.genre_top_word_by_frequency(rows))
    exp = [(1, "Most Common 5-Letter Word in Each Genre (excluding 'verse'):")]
    exp += [(i + 2, f"{g}: {w}") for i, (g, w, _) in enumerate(pairs)]
    same(words.genre_word_report(spark, data_dir), exp)


def test_longest_songs(spark, data_dir, rows):
    same(lengths.longest_song_by_words(spark, data_dir), brute.longest(rows, lambda t: t, brute.word_count))
    same(lengths.longest_song_by_words_trimmed(spark, data_dir), brute.longest(rows, brute.astrip, brute.word_count_trimmed))
    same(lengths.longest_song_by_lines(spark, data_dir), brute.longest(rows, brute.astrip, brute.line_count))
    same(lengths.longest_song_by_lf_lines(spark, data_dir), brute.longest(rows, lambda t: t, brute.lf_lines))


def test_song_measures(spark, data_dir, rows):
    same(
        lengths.song_word_counts(spark, data_dir),
        [(r["song_id"], r["title"], brute.word_count(r["lyrics"]), brute.word_count_trimmed(r["lyrics"])) for r in rows],
    )
    same(
        lengths.song_line_counts(spark, data_dir),
        [(r["song_id"], brute.line_count(r["lyrics"]), brute.lf_lines(r["lyrics"])) for r in rows],
    )


def test_longest_songs_top_k(spark, data_dir, rows):
    ordered = sorted(rows, key=lambda r: (-brute.word_count(r["lyrics"]), brute.key_asc(r["title"]), r["song_id"]))
    exp = [(i + 1, r["song_id"], r["title"], brute.word_count(r["lyrics"])) for i, r in enumerate(ordered[:10])]
    same(lengths.longest_songs_top_k(spark, data_dir), exp)


def test_per_genre_lengths(spark, data_dir, rows):
    g = defaultdict(list)
    for r in rows:
        g[brute.genre(r["genre"])].append(r)
    exp = []
    for k, rs in g.items():
        b = min(rs, key=lambda r: (-brute.line_count(r["lyrics"]), brute.key_asc(r["title"]), r["song_id"]))
        exp.append((k, b["song_id"], b["title"], brute.line_count(b["lyrics"])))
    same(lengths.longest_song_per_genre(spark, data_dir), exp)
    stats = []
    for k, rs in g.items():
        wc = [brute.word_count(r["lyrics"]) for r in rs]
        lc = [brute.line_count(r["lyrics"]) for r in rs]
        stats.append((k, len(rs), sum(wc), sum(wc) / len(rs), max(wc), sum(lc) / len(rs), max(lc)))
    same(lengths.genre_length_stats(spark, data_dir), stats)


def test_genre_words(spark, data_dir, rows):
    c = brute.genre_word_counts(rows)
    same(words.genre_word_counts(spark, data_dir), [(g, w, n) for (g, w), n in c.items()])
    same(words.genre_top_word_by_frequency(spark, data_dir), brute.genre_top_word_by_frequency(rows))
    exp = []
    for g in {g for g, _ in c}:
        exp += [(g, k, w, n) for k, w, n in brute.ranked(Counter({w: n for (gg, w), n in c.items() if gg == g}), 10)]
    same(words.genre_top_k_words(spark, data_dir), exp)


def test_genre_vocabulary_and_song_frequency(spark, data_dir, rows):
    c = brute.genre_word_counts(rows, drop=())
    genres = {brute.genre(r["genre"]) for r in rows}
    exp = []
    for g in genres:
        per = {w: n for (gg, w), n in c.items() if gg == g}
        exp.append((g, len(per), sum(per.values())))
    same(words.genre_vocabulary_size(spark, data_dir), exp)
    sf = Counter()
    for r in rows:
        for w in set(brute.tokens(r["lyrics"])):
            sf[(brute.genre(r["genre"]), w)] += 1
    same(words.word_song_frequency(spark, data_dir), [(g, w, n) for (g, w), n in sf.items()])


def test_genre_distinctive_words(spark, data_dir, rows):
    c = brute.genre_word_counts(rows)
    totals, df = Counter(), Counter()
    for (g, w), n in c.items():
        totals[g] += n
        df[w] += 1
    big_g = len(totals)
    scored = defaultdict(dict)
    for (g, w), n in c.items():
        s = (n / totals[g]) * math.log(big_g / df[w])
        if s > 0:
            scored[g][w] = s
    exp = []
    for g, ws in scored.items():
        top = sorted(ws.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        exp += [(g, i + 1, w, s) for i, (w, s) in enumerate(top)]
    got = words.genre_distinctive_words(spark, data_dir).collect()
    assert sorted((r.genre, r.rank, r.word) for r in got) == sorted((g, k, w) for g, k, w, _ in exp)
    scores = {(g, w): s for g, _, w, s in exp}
    for r in got:
        assert math.isclose(r.score, scores[(r.genre, r.word)], rel_tol=1e-9)


def test_votes(spark, data_dir, rows):
    votes = []
    for r in rows:
        v = brute.song_vote(r["lyrics"])
        if v:
            votes.append((r["song_id"], brute.agenre(r["genre"]), v[0], v[1]))
    same(words.song_top_word(spark, data_dir), votes)
    c = brute.genre_word_votes(rows, LISTED)
    same(words.genre_word_votes(spark, data_dir), [(g, w, n) for (g, w), n in c.items()])
    same(words.genre_top_word_by_votes(spark, data_dir), brute.genre_top_word_by_votes(rows, LISTED))


def test_token_lists(spark, data_dir, rows):
    same(words.song_word_tokens(spark, data_dir), [(r["song_id"], brute.genre(r["genre"]), brute.tokens(r["lyrics"])) for r in rows])
    same(words.song_ascii_tokens(spark, data_dir), [(r["song_id"], brute.ascii_tokens(r["lyrics"])) for r in rows])


def test_artist_top_word(spark, data_dir, rows):
    c = defaultdict(Counter)
    for r in rows:
        a = brute.uname(r["main_artist"])
        if a:
            c[a].update(w for w in brute.tokens(r["lyrics"]) if w != "verse")
    exp = [(a, *brute.best(cnt)) for a, cnt in c.items() if cnt]
    same(words.artist_top_word(spark, data_dir), exp)


def test_section_header_counts(spark, data_dir, rows):
    import re

    c = Counter()
    for r in rows:
        for line in re.split("\r\n|[\n\x0b\x0c\r\x85\u2028\u2029]", r["lyrics"] or ""):
            h = line.strip()
            if len(h) >= 2 and h.startswith("[") and h.endswith("]"):
                label = re.sub(r"[ 0-9]+\Z", "", h[1:-1].strip().lower())
                c[(brute.genre(r["genre"]), label)] += 1
    same(words.section_header_counts(spark, data_dir), [(g, label, n) for (g, label), n in c.items()])


def test_weekly_genre_top_words(spark, data_dir, rows):
    c = defaultdict(Counter)
    for r in rows:
        day = r["scraped_at"].date()
        week = day - dt.timedelta(days=day.weekday())
        c[(week, brute.genre(r["genre"]))].update(w for w in brute.tokens(r["lyrics"]) if w != "verse")
    exp = [(wk, g, *brute.best(cnt)) for (wk, g), cnt in c.items() if cnt]
    same(words.weekly_genre_top_words(spark, data_dir), exp)


def test_table_jobs(spark, data_dir, rows):
    same(tables.count_records(spark, data_dir), [(len(rows),)])
    g = defaultdict(list)
    for r in rows:
        g[brute.genre(r["genre"])].append(r["song_id"])
    same(tables.genre_song_counts(spark, data_dir), [(k, len(v), len(set(v))) for k, v in g.items()])
    cols = [f for f in rows[0]] if rows else []
    distinct = {tuple(r[c] for c in cols) for r in rows}
    same(tables.dedupe_song_records(spark, data_dir), distinct)
    latest = brute.latest_by_song(rows)
    same(tables.latest_song_versions(spark, data_dir), [tuple(r[c] for c in cols) for r in latest.values()])
    same(tables.read_songs_table(spark, data_dir), [tuple(r[c] for c in cols) for r in rows])


def test_normalize_songs(spark, data_dir, rows):
    exp = [
        (
            r["song_id"],
            brute.ustrip(r["title"]),
            brute.genre(r["genre"]),
            brute.uname(r["main_artist"]),
            brute.literal(r["features"])[0],
            r["lyrics"] or "",
            r["scraped_at"],
            r["landed_at"],
        )
        for r in rows
    ]
    same(tables.normalize_songs(spark, data_dir), exp)


def test_genre_feature_rate(spark, data_dir, rows):
    songs, featured = Counter(), Counter()
    for r in rows:
        songs[brute.genre(r["genre"])] += 1
        featured[brute.genre(r["genre"])] += bool(brute.feats(r["features"], "literal"))
    same(features.genre_feature_rate(spark, data_dir), [(g, n, featured[g], featured[g] / n) for g, n in songs.items()])


def test_artist_first_appearance(spark, data_dir, rows):
    first = {}
    for r in sorted(rows, key=lambda r: (r["scraped_at"], r["song_id"])):
        if name := brute.uname(r["main_artist"]):
            first.setdefault(name, (name, r["scraped_at"].date(), r["song_id"], r["title"]))
    same(artists.artist_first_appearance(spark, data_dir), first.values())
