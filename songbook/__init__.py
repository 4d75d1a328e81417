"""songbook: Spark jobs for large song-lyrics collections.

The package answers the questions a lyrics archive asks of its data (the
longest songs, the leading main, featured and overall artists, the top words
of every genre) and the ingest work around them: reading raw multi-line CSV
dumps in parallel, cleaning, de-duplicating and upserting records, and
streaming new records into tables.

Layout:

* ``functions``  column expressions (text cleaning, tokens, feature lists)
* ``sources``    table and raw-file readers
* ``operators``  reusable DataFrame operators (ranking, credits, graphs, ...)
* ``plans``      end-to-end jobs taking ``(spark, data_dir)``
* ``streaming``  Structured Streaming jobs
"""
