"""Rows of a test table as plain dictionaries."""

from __future__ import annotations

import pyarrow.parquet as pq


def read_rows(folder: str, table: str = "song_records") -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()
