"""How often songs are viewed: the leading songs of every year, and how fast songs gain views.

Views are stored as text and compared as numbers.  Anything but 1 to 18 digits is no count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.operators.ranking import top_k_per_group
from songbook.plans.classify import latest_songs
from songbook.plans.lyrics import YEAR_RE
from songbook.sources.tables import song_records
from songbook.streaming.songs import wall_clock_instant

VIEWS_RE = r"\A[0-9]{1,18}\z"
MICROSECONDS_PER_DAY = 86_400_000_000

MOST_VIEWED_SONGS_BY_YEAR_SQL = r"""
WITH latest AS (
    SELECT DISTINCT ON (song_id) * FROM song_records ORDER BY song_id, scraped_at DESC
), counted AS (
    SELECT CAST(release_year AS INTEGER) AS release_year, song_id, title, main_artist, CAST(views AS BIGINT) AS views
    FROM latest
    WHERE regexp_full_match(release_year, '[0-9]{4}') AND regexp_full_match(views, '[0-9]{1,18}')
)
SELECT release_year,
    CAST(row_number() OVER (PARTITION BY release_year ORDER BY views DESC, song_id) AS INTEGER) AS rank,
    song_id, title, main_artist, views
FROM counted
QUALIFY rank <= 10
"""


def most_viewed_songs_by_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed songs of every release year, by each song's latest scrape."""
    songs = latest_songs(
        song_records(spark, data_dir).select("song_id", "scraped_at", "release_year", "views", "title", "main_artist")
    )
    counted = songs.where(F.col("release_year").rlike(YEAR_RE) & F.col("views").rlike(VIEWS_RE)).select(
        F.col("release_year").cast("int").alias("release_year"),
        "song_id",
        "title",
        "main_artist",
        F.col("views").cast("long").alias("views"),
    )
    ranked = top_k_per_group(counted, ["release_year"], "views", ["song_id"], k)
    return ranked.select("release_year", "rank", "song_id", "title", "main_artist", "views")


def song_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views gained between the last two scrapes of every song that was scraped twice or more.

    A scrape without a view count is passed over.  Records count at the time they were
    scraped, however late they arrive.
    """
    songs = song_records(spark, data_dir).select("song_id", "scraped_at", "title", "main_artist", "views")
    scrapes = songs.where(F.col("views").rlike(VIEWS_RE)).dropDuplicates(["song_id", "scraped_at"])
    last_two = top_k_per_group(scrapes, ["song_id"], "scraped_at", [], 2)
    row = F.struct("title", "main_artist", "scraped_at", F.col("views").cast("long").alias("views"))
    later, earlier = (F.max(F.when(F.col("rank") == n, row)).alias(name) for n, name in ((1, "later"), (2, "earlier")))
    pairs = last_two.groupBy("song_id").agg(later, earlier).where(F.col("earlier").isNotNull())
    gained = F.col("later.views") - F.col("earlier.views")
    passed = [F.unix_micros(wall_clock_instant(F.col(f"{side}.scraped_at"))) for side in ("later", "earlier")]
    return pairs.select(
        "song_id",
        "later.title",
        "later.main_artist",
        F.col("earlier.scraped_at").alias("from_time"),
        F.col("later.scraped_at").alias("to_time"),
        "later.views",
        gained.alias("gained"),
        (gained / ((passed[0] - passed[1]) / MICROSECONDS_PER_DAY)).alias("gained_per_day"),
    )
