"""Column expressions for cleaning and measuring song text.

Every function here takes and returns a ``pyspark.sql.Column`` built from
built-in Spark functions, so the work stays inside the JVM and whole-stage
code generation.  Nothing here touches rows in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters for which Python's str.isspace() is true (29 code points):
# U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000.
UNICODE_WS = (
    "".join(chr(c) for c in range(0x09, 0x0E))
    + "".join(chr(c) for c in range(0x1C, 0x21))
    + "\u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

def sql_trim_set(chars: str) -> str:
    """A set of characters as a single-quoted SQL string literal."""
    return "'" + chars.replace("'", "''") + "'"


# Code points U+0000-U+0020, what JVM String.trim() removes.
ASCII_WS = "".join(chr(c) for c in range(0x00, 0x21))

# Line breaks a JVM regex \R matches on its own (CRLF also counts once).
LINE_BREAKS = "\n\u000b\u000c\r\u0085\u2028\u2029"

# Regex pieces: a word character is a Unicode letter, a Unicode number or '_'.
WORD_CHAR = r"[\p{L}\p{N}_]"
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"
LINE_BREAK_RE = "\r\n|[\n\u000b\u000c\r\u0085\u2028\u2029]"

NO_WORD_PLACEHOLDER = "No 5-letter words found"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Strip Unicode whitespace (Python ``str.strip()``) from both ends."""
    return F.btrim(_col(c), F.lit(UNICODE_WS))


def strip_ascii(c: Column | str) -> Column:
    """Strip code points U+0000-U+0020 (JVM ``String.trim()``) from both ends."""
    return F.btrim(_col(c), F.lit(ASCII_WS))


def or_empty(c: Column | str) -> Column:
    """Treat a NULL string as the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def name_or_null(c: Column) -> Column:
    """Turn an empty name into NULL so that it never forms a group."""
    return F.when(c != "", c)


def unicode_name(c: Column | str) -> Column:
    """A credited name: Unicode whitespace stripped, NULL when empty."""
    return name_or_null(strip_unicode(c))


def ascii_name(c: Column | str) -> Column:
    """A credited name as the JVM trims it: U+0000-U+0020 stripped, NULL when empty."""
    return name_or_null(strip_ascii(c))


def normal_genre(c: Column | str) -> Column:
    """Genre with Unicode whitespace stripped and lower-cased; NULL becomes ''."""
    return F.lower(strip_unicode(or_empty(c)))


def ascii_genre(c: Column | str) -> Column:
    """Genre stripped of U+0000-U+0020 and lower-cased; NULL becomes ''."""
    return F.lower(strip_ascii(or_empty(c)))


def count_char(c: Column, ch: str) -> Column:
    """Number of occurrences of a single character in a string."""
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def word_count(lyrics: Column | str) -> Column:
    """Spaces plus one, untrimmed; NULL counts as ''. Newlines do not split words."""
    text = or_empty(lyrics)
    return (count_char(text, " ") + 1).cast("bigint")


def word_count_trimmed(lyrics: Column | str) -> Column:
    """Spaces plus one after stripping U+0000-U+0020 from both ends."""
    return word_count(strip_ascii(or_empty(lyrics)))


def lf_line_count(lyrics: Column | str) -> Column:
    """LF characters plus one, untrimmed; NULL counts as ''."""
    return (count_char(or_empty(lyrics), "\n") + 1).cast("bigint")


def line_count(lyrics: Column | str) -> Column:
    """Lines on any Unicode line break, as a JVM ``split("\\R")`` counts them.

    The text is stripped of U+0000-U+0020, trailing line breaks are dropped,
    and the remaining breaks are counted (CRLF once) plus one.  A non-empty
    text that consists only of breaks gives 0.
    """
    stripped = strip_ascii(or_empty(lyrics))
    body = F.rtrim(stripped, F.lit(LINE_BREAKS))
    breaks = F.regexp_count(body, F.lit(LINE_BREAK_RE))
    return (
        F.when((stripped != "") & (body == ""), F.lit(0))
        .otherwise(breaks + 1)
        .cast("bigint")
    )


def words(text: Column) -> Column:
    """Maximal runs of Unicode letters, numbers and '_' (an array, in order)."""
    return F.filter(F.split(text, NON_WORD_RUN), lambda w: w != "")


def word_tokens(lyrics: Column | str, length: int = 5) -> Column:
    """Words of exactly ``length`` code points in the lower-cased lyrics."""
    text = F.lower(or_empty(lyrics))
    return F.filter(F.split(text, NON_WORD_RUN), lambda w: F.length(w) == length)


def ascii_tokens(lyrics: Column | str, length: int = 5) -> Column:
    """Words of exactly ``length`` letters a-z in the stripped, lower-cased lyrics.

    A run of letters next to an accented letter or a digit belongs to a longer
    word and is not a token.
    """
    text = F.lower(strip_ascii(or_empty(lyrics)))
    pattern = "^[a-z]{%d}$" % length
    return F.filter(F.split(text, NON_WORD_RUN), lambda w: w.rlike(pattern))


def drop_words(tokens: Column, stop_words: list[str]) -> Column:
    """Remove every occurrence of the given words, keeping order and repeats."""
    if not stop_words:
        return tokens
    return F.filter(tokens, lambda w: ~w.isin(*stop_words))


def word_counts(ordered: Column) -> Column:
    """Each word of a sorted array, which is not empty, with its count ``f``: array of structs."""
    places = F.transform(ordered, lambda word, i: F.when((i == 0) | (word != F.get(ordered, i - 1)), i))
    starts = F.filter(places, lambda i: i.isNotNull())
    ends = F.concat(F.slice(starts, 2, F.size(ordered)), F.array(F.size(ordered)))
    return F.zip_with(
        starts, ends, lambda start, end: F.struct(F.get(ordered, start).alias("word"), (end - start).cast("long").alias("f"))
    )
