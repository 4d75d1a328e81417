"""Quality rules: keep documents that look like prose in their language.

Two histograms describe a document: the share of each character class, and the
share of each common word.  Both are compared with the reference of the
document's language by Jensen-Shannon distance.  A reference takes the median
share of each bin over all documents of the language.  It follows the corpus,
and the junk in the corpus does not move it.
Short documents say too little for a fair comparison and are only held to the
base rules.

Everything runs as column expressions in the JVM.  Each document is measured
once; its few numbers are stored, and references and verdicts come from them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.llm.lines import BLANKS
from songbook.llm.tables import documents, stored, text_or_empty
from songbook.operators.once import computed_once

BLANK_RUN = "[ \\t\\n\\x0b\\f\\r]+"

#: Frequent words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in a is that it for was with be on "
    "der die und das von zu den mit sich ein nicht für "
    "le les des et un une du est que pour dans qui "
    "el los las y del una por con no se su para"
).split()

#: Character classes, as what to delete to leave the class.  Digits are left out
#: altogether: a phone number in a short note does not make it bad prose.
CLASSES = {
    "upper": "\\P{Lu}+",
    "lower": "\\P{Ll}+",
    "symbol": "[^#*$%&|<>]+",
    "stop": "[^.,;:!?]+",
}

#: Bins of each histogram, counting the last one for all the rest.
BINS = {"chars": len(CLASSES) + 1, "common": len(COMMON_WORDS) + 1}

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeat_words(df: DataFrame) -> DataFrame:
    """Add the number of words inside three-word windows that occur again.

    Sorting the windows' hashes with their positions puts repeats side by side.
    Each step is a column of its own, because an expression inside a lambda is
    worked out anew for every element.
    """
    n = F.size("words")
    hashes = F.transform(
        F.slice("words", F.lit(1), F.greatest(n - 2, F.lit(0))),
        lambda x, i: F.xxhash64(x, F.get("words", i + 1), F.get("words", i + 2)),
    )
    df = computed_once(df, windows=hashes)
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    df = computed_once(
        df,
        placed=F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(placed)),
    ).drop("windows")

    def again(x: Column, i: Column) -> Column:
        return (F.get("placed", i - 1)["h"] == x["h"]) | (F.get("placed", i + 1)["h"] == x["h"])

    repeated = F.filter("placed", lambda x, i: F.coalesce(again(x, i), F.lit(False)))
    df = computed_once(df, at=F.sort_array(F.transform(repeated, lambda x: x["i"]))).drop("placed")
    reach = F.transform("at", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("at", i + 1) - x, F.lit(3))))
    total = F.aggregate(reach, F.lit(0), lambda a, b: a + b)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("at")


def measure(docs: DataFrame) -> DataFrame:
    """Counts and histograms of each document, one row per input row."""
    text = text_or_empty("text")
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN, -1))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    df = docs.select("doc_id", "lang", text.alias("text"))
    df = computed_once(df, words=words, lowered=F.split(F.lower(trimmed), BLANK_RUN, -1), lines=lines)
    df = df.select(
        "doc_id",
        "lang",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.translate("text", BLANKS, "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("text", "[^0-9]+", "")).cast("long").alias("n_digits"),
        F.char_length(F.regexp_replace("text", CLASSES["symbol"], "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.array(*[F.char_length(F.regexp_replace("text", c, "")).cast("long") for c in CLASSES.values()]).alias("chars"),
        _common_codes(F.col("lowered")).alias("codes"),
    )
    counts = [F.length("codes") - F.length(F.replace("codes", F.lit(c))) for c in _codes()]
    df = df.withColumn("common", F.array(*counts).cast("array<bigint>")).drop("codes")
    return _repeat_words(df).drop("words")


def _codes() -> str:
    return string.ascii_letters[: len(COMMON_WORDS)]


def _common_codes(words: Column) -> Column:
    """A text's common words, one letter each, which makes them cheap to count."""
    listed = F.array(*[F.lit(w) for w in COMMON_WORDS])
    common = F.filter(words, lambda x: x.isin(COMMON_WORDS))
    return F.array_join(
        F.transform(common, lambda x: F.substring(F.lit(_codes()), F.array_position(listed, x).cast("int"), F.lit(1))), ""
    )


def _shares(counts: Column, total: Column) -> Column:
    """Shares of the total, with what the counts leave over as the last one."""
    whole = F.greatest(total, F.lit(1)).cast("double")
    shares = F.transform(counts, lambda c: c / whole)
    return F.concat(shares, F.array(F.greatest(F.lit(0.0), 1 - _sum(shares))))


def _with_shares(measured: DataFrame) -> DataFrame:
    return measured.withColumns(
        {"chars": _shares(F.col("chars"), F.col("word_chars") - F.col("n_digits")), "common": _shares(F.col("common"), F.col("n_words"))}
    )


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _whole(shares: Column) -> Column:
    """Scale shares to a sum of one."""
    return F.transform(shares, lambda x: x / F.greatest(_sum(shares), F.lit(1e-9)))


def _surprise(share: Column, mean: Column) -> Column:
    return F.when(share > 0, share * F.log2(share / mean)).otherwise(0.0)


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two arrays of shares."""

    def term(a: Column, b: Column) -> Column:
        return (_surprise(a, (a + b) / 2) + _surprise(b, (a + b) / 2)) / 2

    return F.sqrt(F.greatest(F.lit(0.0), _sum(F.zip_with(p, q, term))))


def judge_quality(
    docs: DataFrame,
    max_char_distance: float = 0.2,
    max_word_distance: float = 0.4,
    min_words: int = 50,
    min_chars: int = 200,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (doc_id, text, lang).

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated three-word windows.  ``kept`` is
    false if that holds or if a distance to the language's reference is over its
    maximum.  Texts of fewer than ``min_chars`` characters in words are not compared.

    A NULL text has no words.  A NULL language is a language of its own.
    Where a language has no document long enough for a reference, the distances are 0.
    Repeated rows each get a row.
    """
    measured = stored(_with_shares(measure(docs)), "quality")
    medians = [
        F.percentile_approx(F.col(kind)[i], 0.5, F.lit(1000)).alias(f"{kind}_{i}") for kind, n in BINS.items() for i in range(n)
    ]
    long_enough = measured.where((F.col("word_chars") >= min_chars) & (F.col("n_words") >= min_words))
    usual = long_enough.groupBy("lang").agg(*medians)
    references = usual.select(
        F.col("lang").alias("reference"),
        *[_whole(F.array(*[F.col(f"{kind}_{i}") for i in range(n)])).alias(f"usual_{kind}") for kind, n in BINS.items()],
    )
    joined = measured.join(references, F.col("lang").eqNullSafe(F.col("reference")), "left")
    short = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    char_distance = F.coalesce(js_distance(F.col("chars"), F.col("usual_chars")), F.lit(0.0))
    word_distance = F.coalesce(js_distance(F.col("common"), F.col("usual_common")), F.lit(0.0))
    like = (F.col("word_chars") < min_chars) | (
        (F.col("char_distance") <= max_char_distance) & (F.col("word_distance") <= max_word_distance)
    )
    return (
        joined.withColumns({"char_distance": char_distance, "word_distance": word_distance, "base_failed": short})
        .withColumn("kept", ~F.col("base_failed") & like)
        .select("doc_id", *MEASURES, "base_failed", "kept", "char_distance", "word_distance")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents."""
    return judge_quality(documents(spark, data_dir))
