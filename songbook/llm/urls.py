"""Judge page addresses by prefix rules and by a list of blocked addresses.

Rules and list entries are canonical address prefixes: a host that also covers
its subdomains, and the start of a path.  Each address is turned into the few
prefixes that could be listed.  A blocked Bloom filter throws out nearly all
of them, and an exact hash join on the survivors removes its false positives.

The filter has one 64-bit word per block and a fixed number of blocks, so it
can be broadcast however long the list grows.  A longer list only lets more
candidates through to the exact join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.llm.tables import ascii_lower, free_name, pages

FILTER_BLOCKS = 1 << 16

#: (verdict, host, path): the longest rule that fits decides.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

#: Words that mark a host as unwanted when they stand alone in its name.
UNWANTED_WORDS = ["ads", "adult", "bets", "casino", "porn", "spam", "warez"]

ENTRY_SCHEMA = "verdict string, host string, path string"


def url_host(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the path; '' without one."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Path up to ``?`` or ``#``; '' where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def unwanted_hosts(page_urls: DataFrame, words: Sequence[str] = UNWANTED_WORDS) -> DataFrame:
    """Compile a block list from a crawl: hosts whose names hold an unwanted word.

    Returns (host, path) with an empty path, which covers the whole site, home
    addresses without a path included.
    """
    host = url_host(F.col("url"))
    parts = F.split(host, "[.-]")
    unwanted = F.arrays_overlap(parts, F.array(*[F.lit(w) for w in words]))
    return page_urls.where(unwanted).select(host.alias("host"), F.lit("").alias("path")).distinct()


def _bits(h: Column) -> Column:
    """Four bits of a 64-bit filter word, drawn from different parts of a hash."""
    out = F.lit(0).cast("long")
    for part in range(4):
        at = F.shiftrightunsigned(h, 16 + 12 * part).bitwiseAND(F.lit(63)).cast("int")
        out = out.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), at))
    return out


def _block(h: Column, blocks: int) -> Column:
    return F.pmod(h, F.lit(blocks))


def bloom_blocks(keys: DataFrame, blocks: int = FILTER_BLOCKS) -> DataFrame:
    """Blocked Bloom filter of the column ``key``: at most ``blocks`` rows."""
    h = F.xxhash64("key")
    return keys.groupBy(_block(h, blocks).alias("block")).agg(F.bit_or(_bits(h)).alias("word"))


def judge_urls(
    page_urls: DataFrame, rules: DataFrame, listed: DataFrame, blocks: int = FILTER_BLOCKS
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    ``rules`` holds (verdict, host, path) and ``listed`` holds blocked (host,
    path).  An entry fits its host and all subdomains if the address's path
    starts with its path.  The longest fitting rule decides; where none fits,
    listed addresses are blocked and all others allowed.  A NULL address, or
    one without ``://``, has an empty host and path, fits nothing and is
    allowed.  Repeated rows stay.  Existing columns with the four names are
    replaced.
    """
    entries = rules.select("host", "path", F.col("verdict").alias("ruling")).unionByName(
        listed.select("host", "path", F.lit(None).cast("string").alias("ruling"))
    ).withColumn("key", F.concat("host", "path"))
    lengths = entries.select(F.length("path").alias("n")).distinct().agg(F.sort_array(F.collect_list("n")))
    widths = [n for n in (lengths.first()[0] or [])]

    labels = F.split(url_host(F.col("url")), "[.]")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    path = url_path(F.col("url"))
    heads = F.array_distinct(F.array(*[F.substring(path, 1, n) for n in widths])) if widths else F.array()
    candidates = (
        page_urls.select("url")
        .where(F.col("url").contains("://"))
        .distinct()
        .select("url", F.explode(suffixes).alias("host"), heads.alias("heads"))
        .select("url", "host", F.explode("heads").alias("path"))
        .withColumn("key", F.concat("host", "path"))
        .withColumn("block", _block(F.xxhash64("key"), blocks))
    )
    possible = candidates.join(F.broadcast(bloom_blocks(entries, blocks)), "block").where(
        F.col("word").bitwiseAND(_bits(F.xxhash64("key"))) == _bits(F.xxhash64("key"))
    )
    rank = F.when(F.col("ruling").isNotNull(), F.struct(F.length("key"), F.length("host"), F.col("path")))
    seen, ruling, rule, hit = (free_name(page_urls, n) for n in ("seen_url", "ruling", "fitting_rule", "is_listed"))
    found = (
        possible.select("url", "host", "path", "key")
        .join(entries.hint("shuffle_hash"), ["host", "path", "key"])
        .groupBy(F.col("url").alias(seen))
        .agg(
            F.max_by("key", rank).alias(rule),
            F.max_by("ruling", rank).alias(ruling),
            F.max(F.col("ruling").isNull()).alias(hit),
        )
    )
    judged = page_urls.join(found, F.col("url") == F.col(seen), "left")
    otherwise = F.when(F.coalesce(F.col(hit), F.lit(False)), "block").otherwise("allow")
    return judged.withColumns(
        {
            "host": url_host(F.col("url")),
            "path": url_path(F.col("url")),
            "rule": F.col(rule),
            "verdict": F.coalesce(F.col(ruling), otherwise),
        }
    ).drop(*{seen, ruling, rule, hit} - {"host", "path", "rule", "verdict"})


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for every page of a crawl, with the rule that decided it."""
    crawl = pages(spark, data_dir).select("page_id", "url")
    rules = spark.createDataFrame(RULES, ENTRY_SCHEMA)
    judged = judge_urls(crawl, rules, unwanted_hosts(crawl))
    return judged.select("page_id", "host", "path", "rule", "verdict")
