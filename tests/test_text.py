"""Text measures and tokens against their plain-Python definitions."""

from __future__ import annotations

import brute
from hypothesis import given, settings
from hypothesis import strategies as st

from songbook.functions import text as T

CASES = [
    "",
    "a  b ",
    "\na\nb\n",
    "a\r\nb\rc\u2028d",
    "a\u2028",
    "\u2028",
    "There's NEVER",
    "12345 ab_cd niños",
    "corazón éhello",
    " \t\u3000x\u00a0",
    "\x00 lead",
    "[Verse 1]\r\nhello world\u0085",
    "ｆｕｌｌｗ ｉｄｔｈ² ¹²³⁴⁵",
    "한국어노래 가사는",
    "a\u0301bcde abcde\u0301",
    None,
]

ALPHABET = st.sampled_from(
    list("ab zZ_9é\n\r\t\"',") + ["\u2028", "\u0085", "\u00a0", "\u3000", "ñ", "²", "\u0301", "한"]
)


def _measure(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    out = df.select(
        "s",
        T.strip_unicode("s").alias("su"),
        T.strip_ascii("s").alias("sa"),
        T.word_count("s").alias("wc"),
        T.word_count_trimmed("s").alias("wct"),
        T.line_count("s").alias("lc"),
        T.lf_line_count("s").alias("lf"),
        T.word_tokens("s").alias("wt"),
        T.ascii_tokens("s").alias("at"),
    ).collect()
    return out


def _expected(v):
    return (
        brute.ustrip(v),
        brute.astrip(v),
        brute.word_count(v),
        brute.word_count_trimmed(v),
        brute.line_count(v),
        brute.lf_lines(v),
        brute.tokens(v),
        brute.ascii_tokens(v),
    )


def test_documented_examples(spark):
    rows = {r.s: r for r in _measure(spark, CASES) if r.s is not None}
    assert rows[""].wc == 1 and rows["a  b "].wc == 4
    assert rows["\na\nb\n"].lc == 2 and rows["a\r\nb\rc\u2028d"].lc == 4
    assert rows["\u2028"].lc == 0 and rows[""].lc == 1
    assert rows["\na\nb\n"].lf == 4
    assert rows["There's NEVER"].wt == ["there", "never"]
    assert rows["12345 ab_cd niños"].wt == ["12345", "ab_cd", "niños"]
    assert rows["12345 ab_cd niños"].at == []
    assert rows["corazón éhello"].wt == []


def test_cases_match_python(spark):
    for r in _measure(spark, CASES):
        assert (r.su, r.sa, r.wc, r.wct, r.lc, r.lf, r.wt, r.at) == _expected(r.s), repr(r.s)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=30), min_size=1, max_size=20))
def test_random_text_matches_python(spark, values):
    for r in _measure(spark, values):
        assert (r.su, r.sa, r.wc, r.wct, r.lc, r.lf, r.wt, r.at) == _expected(r.s), repr(r.s)


def test_unicode_whitespace_set():
    spaces = {chr(c) for c in range(0x110000) if chr(c).isspace()}
    assert set(T.UNICODE_WS) == spaces and len(T.UNICODE_WS) == 29
    assert T.ASCII_WS == "".join(chr(c) for c in range(33))
