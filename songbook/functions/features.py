"""The three readings of a song's feature list, such as ``{"A","B"}``.

* ``literal`` reads a list of quoted names (double or single quotes), strips
  each name and drops empties; a braced list that does not read is malformed.
* ``split`` removes the braces and splits on every comma, as a plain string
  splitter does, so a quoted name holding a comma becomes two names.
* ``json`` swaps braces for brackets and reads strict JSON, keeping empty
  names and JSON nulls.

A JSON array whose elements are all scalars is a regular language, so a
single regular expression decides whether a list reads, and
``regexp_extract_all`` recovers each element exactly as written.  Spark's
``from_json`` is used only to unescape string elements.  Everything stays in
JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from songbook.functions.text import or_empty, strip_ascii, strip_unicode

_WS = r"[ \t\n\r]*"
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_CTRL = r"\x00-\x1F"


def _string_res(single_quotes: bool) -> list[str]:
    # With single quotes allowed, \' is also a valid escape (as in Jackson).
    esc = r"""['"\\/bfnrt]""" if single_quotes else r"""["\\/bfnrt]"""
    escape = r"\\(?:%s|u[0-9A-Fa-f]{4})" % esc
    out = [r'"(?:[^"\\%s]|%s)*+"' % (_CTRL, escape)]
    if single_quotes:
        out.append(r"'(?:[^'\\%s]|%s)*+'" % (_CTRL, escape))
    return out


def _scalar_re(single_quotes: bool) -> str:
    return "(?:" + "|".join(_string_res(single_quotes) + [_NUMBER, "true", "false", "null"]) + ")"


def _array_re(single_quotes: bool) -> str:
    v = _scalar_re(single_quotes)
    return r"\A%s\[%s(?:%s(?:%s,%s%s)*+)?%s\]%s\z" % (_WS, _WS, v, _WS, _WS, v, _WS, _WS)


LITERAL_SCALAR_RE = _scalar_re(True)
LITERAL_ARRAY_RE = _array_re(True)
JSON_SCALAR_RE = _scalar_re(False)
JSON_ARRAY_RE = _array_re(False)


def _empty() -> Column:
    return F.array().cast("array<string>")


def _elements(text: Column, single_quotes: bool) -> Column:
    """Elements of a JSON array of scalars that is known to read.

    Strings are unescaped; numbers and booleans keep their text as written;
    ``null`` becomes a NULL element.
    """
    scalar = LITERAL_SCALAR_RE if single_quotes else JSON_SCALAR_RE
    raw = F.regexp_extract_all(text, F.lit(scalar), 0)
    opts = {
        "allowSingleQuotes": "true" if single_quotes else "false",
        "allowNonNumericNumbers": "false",
    }
    parsed = F.from_json(text, "array<string>", opts)
    return F.zip_with(
        raw,
        parsed,
        lambda r, p: F.when(r == "null", F.lit(None).cast("string"))
        .when(r.startswith('"') | r.startswith("'"), p)
        .otherwise(r),
    )


def _braces_to_brackets(c: Column) -> Column:
    return F.translate(c, "{}", "[]")


def literal_braced(features: Column) -> Column:
    s = strip_unicode(features)
    return features.isNotNull() & s.startswith("{") & s.endswith("}")


def literal_malformed(features: Column | str) -> Column:
    """True for a braced list that does not read as a list of quoted scalars."""
    f = F.col(features) if isinstance(features, str) else features
    s = strip_unicode(f)
    t = _braces_to_brackets(s)
    return F.coalesce(literal_braced(f) & ~t.rlike(LITERAL_ARRAY_RE), F.lit(False))


def features_literal(features: Column | str) -> Column:
    """Featured names under the literal reading.

    Not braced (or NULL): ``[]``.  Braced but unreadable: NULL.  Otherwise the
    elements in order, NULLs dropped, each stripped of Unicode whitespace,
    empty names dropped, repeats kept.
    """
    f = F.col(features) if isinstance(features, str) else features
    s = strip_unicode(f)
    t = _braces_to_brackets(s)
    names = F.filter(
        F.transform(
            F.filter(_elements(t, True), lambda x: x.isNotNull()),
            lambda x: strip_unicode(x),
        ),
        lambda x: x != "",
    )
    return (
        F.when(f.isNull() | ~(s.startswith("{") & s.endswith("}")), _empty())
        .when(s == "{}", _empty())
        .when(~t.rlike(LITERAL_ARRAY_RE), F.lit(None).cast("array<string>"))
        .otherwise(names)
    )


def features_split(features: Column | str) -> Column:
    """Featured names under the comma-splitting reading.

    Strip U+0000-U+0020; if braced, take the inside, split at every comma,
    strip each piece, remove one leading and one trailing '"', drop empties.
    """
    f = F.col(features) if isinstance(features, str) else features
    s = strip_ascii(or_empty(f))
    body = F.substr(s, F.lit(2), F.length(s) - 2)
    pieces = F.transform(
        F.split(body, ",", -1),
        lambda p: F.regexp_replace(strip_ascii(p), r'^"|"\z', ""),
    )
    names = F.filter(pieces, lambda p: p != "")
    braced = (F.length(s) >= 2) & s.startswith("{") & s.endswith("}")
    return F.when(braced, names).otherwise(_empty())


def features_json(features: Column | str) -> Column:
    """Featured names under the strict JSON reading.

    NULL or '': ``[]``.  Otherwise braces become brackets and the text must
    be a JSON array of scalars (else NULL).  Each element has every leading
    and trailing '"' removed; NULL elements and empty names stay.
    """
    f = F.col(features) if isinstance(features, str) else features
    t = _braces_to_brackets(f)
    names = F.transform(_elements(t, False), lambda x: F.btrim(x, F.lit('"')))
    return (
        F.when(f.isNull() | (f == ""), _empty())
        .when(~t.rlike(JSON_ARRAY_RE), F.lit(None).cast("array<string>"))
        .otherwise(names)
    )
