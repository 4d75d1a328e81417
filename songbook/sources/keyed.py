"""Stored tables keyed by an id, of which a batch rewrites only the buckets it touches.

Rows are dealt to buckets by a hash of their key.  Merging a batch reads the buckets that
hold its keys and writes them anew into a folder of its own::

    table/_merge=0/_bucket=0 .. _bucket=63     the first batch
    table/_merge=1/_bucket=7, _bucket=12       a batch with keys of two buckets

The newest finished copy of each bucket counts.  Nothing that was written changes, so
readers and a merge don't disturb each other, and a merge that broke off can be run again.
Replaced copies stay until the table's owner removes them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songbook.session import folder_names

BUCKET = "_bucket"
FINISHED = "_SUCCESS"


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path`` with the columns of ``schema``.

    ``n_buckets`` can't change later.  Choose it so that a bucket fits one task.
    """

    spark: SparkSession
    path: str
    key: str
    schema: T.StructType
    n_buckets: int = 64

    def _bucket(self) -> Column:
        return F.pmod(F.hash(self.key), F.lit(self.n_buckets))

    def _newest(self) -> dict[int, int]:
        """The newest finished merge of every bucket."""
        newest: dict[int, int] = {}
        for merge in self._merges():
            names = folder_names(self.spark, os.path.join(self.path, f"_merge={merge}"))
            if FINISHED in names:
                newest |= {int(n.removeprefix(f"{BUCKET}=")): merge for n in names if n.startswith(f"{BUCKET}=")}
        return newest

    def _merges(self) -> list[int]:
        found = (re.fullmatch(r"_merge=(\d+)", name) for name in folder_names(self.spark, self.path))
        return sorted(int(match[1]) for match in found if match)

    def _read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        newest = self._newest()
        chosen = newest if buckets is None else newest.keys() & set(buckets)
        paths = [os.path.join(self.path, f"_merge={newest[b]}", f"{BUCKET}={b}") for b in sorted(chosen)]
        schema = T.StructType([*self.schema.fields, T.StructField(BUCKET, T.IntegerType())])
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths).select(*schema.names)

    def read(self) -> DataFrame:
        """The table as of now."""
        return self._read().drop(BUCKET)

    def merge(self, batch: DataFrame, merged: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Merge a batch in.

        ``merged`` gets the stored rows of the touched buckets and the batch, and returns
        what the buckets shall hold.  Both carry their bucket in the column ``BUCKET``,
        which the result keeps.
        """
        batch = batch.withColumn(BUCKET, self._bucket())
        touched = [row[BUCKET] for row in batch.select(BUCKET).distinct().collect()]
        if touched:
            merge = max(self._merges(), default=-1) + 1
            rows = merged(self._read(touched), batch).select(*self.schema.names, BUCKET)
            rows.write.partitionBy(BUCKET).parquet(os.path.join(self.path, f"_merge={merge}"))
