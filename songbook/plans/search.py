"""Search jobs: songs by remembered words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songbook.operators.search import SCORE_DECIMALS, search, write_word_index
from songbook.plans.classify import latest_songs
from songbook.session import work_path
from songbook.sources.tables import song_records


def lyrics_search(spark: SparkSession, data_dir: str, query: str = "never tonight fire", k: int = 10) -> DataFrame:
    """Index the newest lyrics of every song by word and return the ``k`` songs that match ``query`` best.

    To search an index again, call ``operators.search.search`` on its folder.
    """
    songs = song_records(spark, data_dir)
    index = work_path(spark, "lyrics_index")
    write_word_index(latest_songs(songs.select("song_id", "lyrics", "scraped_at")), "song_id", "lyrics", index)
    found = search(spark, index, "song_id", query, k)
    titles = songs.select("song_id", "title", "scraped_at").join(F.broadcast(found.select("song_id")), "song_id", "left_semi")
    order = Window.orderBy(F.round("score", SCORE_DECIMALS).desc(), "song_id")
    ranked = found.join(latest_songs(titles), "song_id").withColumn("rank", F.row_number().over(order))
    return ranked.select("rank", "song_id", "title", "score")
