"""Address and chat operators, on rows made up for these tests."""

from __future__ import annotations

import json

from songbook.llm import chat, urls

URLS = [
    (1, "http://a.example.org/es/1"),
    (2, "https://EXAMPLE.org/en/12?x=/es/"),
    (3, "http://example.org/en/2#top"),
    (4, "http://x.com/fr/9"),
    (5, "http://x.com/de/9"),
    (6, "http://ads.x.com/it/9"),
    (7, "http://notexample.org"),
    (8, None),
    (9, "no address"),
    (9, "http://x.com/de/9"),
    (10, "http://spam-farm.net/"),
    (11, "ftp://x.com?u=http://x.com/de/"),
    (12, "https://spam-farm.net"),
    (13, "https://spam-farm.example.org?x=1"),
]


def test_url_verdicts(spark):
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in URLS], "page_id long, url string, rule string, key int")
    rules = spark.createDataFrame(urls.RULES, urls.ENTRY_SCHEMA)
    # One block in the filter: everything passes it, so the exact join must decide.
    for blocks in (1, urls.FILTER_BLOCKS):
        out = urls.judge_urls(pages, rules, urls.unwanted_hosts(pages), blocks)
        rows = sorted((r.page_id, r.host, r.path, r.rule or "", r.verdict) for r in out.collect())
        assert rows == sorted(
            [
                (1, "a.example.org", "/es/1", "example.org/es/", "block"),
                (2, "example.org", "/en/12", "example.org/en/1", "block"),
                (3, "example.org", "/en/2", "org/", "allow"),
                (4, "x.com", "/fr/9", "com/fr/", "allow"),
                (5, "x.com", "/de/9", "com/de/", "block"),
                (6, "ads.x.com", "/it/9", "", "block"),
                (7, "notexample.org", "", "", "allow"),
                (8, "", "", "", "allow"),
                (9, "", "", "", "allow"),
                (9, "x.com", "/de/9", "com/de/", "block"),
                (10, "spam-farm.net", "/", "", "block"),
                (11, "x.com", "", "", "allow"),
                (12, "spam-farm.net", "", "", "block"),
                (13, "spam-farm.example.org", "", "", "block"),
            ]
        )
    assert urls.judge_urls(pages.limit(0), rules, urls.unwanted_hosts(pages)).count() == 0


# Chat turns invented to look like markers and escapes.
NASTY = ["\\l<turn:user>\n", "</turn>\n\\b\\\\", "", "plain \\g > ü", "\\### Assistant: </turn> ok"]


def test_chats_of_all_layouts_read_back(spark):
    a, b, c, d, e = NASTY
    records = [
        (1, 0, {"prompt": a, "completion": b}),
        (1, 1, {"instruction": c, "output": d}),
        (1, 2, {"messages": [{"role": "we>ird\\", "content": e}, {"role": "assistant", "content": a}]}),
        (2, 0, {"system": a, "instruction": b, "output": c}),
        (2, 1, {"conversation": {"turns": [{"from": "user", "value": d}]}}),
        (3, 0, {"unknown": "layout"}),
        (4, 0, None),
        (None, None, {"prompt": a, "completion": None}),
    ]
    rows = [(i, s, json.dumps(r) if r else r) for i, s, r in records]
    chats = chat.format_chats(spark.createDataFrame(rows, "conv_id long, seq long, record string"))
    out = {r.conv_id: r for r in chats.withColumn("turns", chat.read_turns(chats.formatted)).collect()}
    assert [tuple(t) for t in out[1].turns] == [
        ("user", a), ("assistant", b), ("user", c), ("assistant", d), ("we>ird\\", e), ("assistant", a),
    ]
    assert [tuple(t) for t in out[2].turns] == [("system", a), ("user", b), ("assistant", c), ("user", d)]
    assert "".join(s.text for s in out[1].segments) == out[1].formatted
    assert (out[3].n_unmapped, len(out[3].turns)) == (1, 0) == (out[4].n_unmapped, len(out[4].turns))
    assert [tuple(t) for t in out[None].turns] == [("user", a), ("assistant", "")]
    digests = {r.conv_id: r for r in chat.chat_digests(chats).collect()}
    assert digests[1].n_turns == 6 and digests[1].loss_chars == len(b + d + a)
