"""The three feature-list readings against a hand-written parser."""

from __future__ import annotations

import brute
from hypothesis import given, settings
from hypothesis import strategies as st

from songbook.functions import features as FT

CASES = [
    "{}",
    '{"A","B"}',
    '{"T, The C"}',
    "{A,B}",
    "{'A'}",
    '{" A ",""}',
    '{"a{b}"}',
    '{"say \\"hi\\""}',
    '["A"]',
    '{"A",null}',
    '{"A",1,"B"}',
    '{"A",}',
    '{"K\\$"}',
    '{"A" "B"}',
    '{["x"]}',
    '{"A"}{"B"}',
    "{1.50, 1e5, true, -0}",
    "{NaN}",
    '{"a\tb"}',
    ' {"x"} ',
    '{"Dee, Jr."}',
    "",
    None,
    '{"Miüxtor"',
    "{'it\\'s'}",
    '{"A",{"b":1}}',
    "{ }",
    '{"\\u00e9"}',
    '{"Rafezu & The Gaqulus",null}',
    "\u00a0{\"A\"}\u3000",
    "{,}",
    '{"A",,"B"}',
    "{01}",
]

PIECES = st.sampled_from(
    ['"A"', '"B b"', "'C'", "D", "null", "1", "-2.5e3", "true", '""', '" e "', ",", " ", "{", "}", "[", "]",
     '"x,y"', '"q\\"q"', "'\\''", '"\\n"', '"a\\z"', "\u00a0", '"Zoë"']
)


def _read(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "f string")
    return df.select(
        "f",
        FT.features_literal("f").alias("lit"),
        FT.literal_malformed("f").alias("bad"),
        FT.features_split("f").alias("split"),
        FT.features_json("f").alias("json"),
    ).collect()


def _check(rows):
    for r in rows:
        lit, bad = brute.literal(r.f)
        assert (r.lit, r.bad) == (lit, bad), repr(r.f)
        assert r.split == brute.split(r.f), repr(r.f)
        assert r.json == brute.json_list(r.f), repr(r.f)


def test_documented_examples(spark):
    rows = {r.f: r for r in _read(spark, CASES) if r.f is not None}
    assert rows['{" A ",""}'].lit == ["A"]
    assert rows['{"a{b}"}'].lit == ["a[b]"]
    assert rows["{A,B}"].lit is None and rows["{A,B}"].bad
    assert rows['{"Dee, Jr."}'].split == ["Dee", "Jr."]
    assert rows['{" A ",""}'].split == [" A "]
    assert rows["{A,B}"].split == ["A", "B"]
    assert rows["{'A'}"].split == ["'A'"]
    assert rows['{" A ",""}'].json == [" A ", ""]
    assert rows['{"say \\"hi\\""}'].json == ['say "hi']
    assert rows['["A"]'].json == ["A"]
    assert rows["{'A'}"].json is None


def test_cases_match_parser(spark):
    _check(_read(spark, CASES))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(PIECES, max_size=8).map(lambda ps: "{" + "".join(ps) + "}"), min_size=1, max_size=25))
def test_random_lists_match_parser(spark, values):
    _check(_read(spark, values))


@settings(max_examples=20, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(['"A"', "'B'", '" C "', "1", "null", '"D,E"']), max_size=5).map(
            lambda xs: "{" + ",".join(xs) + "}"
        ),
        min_size=1,
        max_size=25,
    )
)
def test_random_well_formed_lists(spark, values):
    _check(_read(spark, values))
