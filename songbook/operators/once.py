"""Evaluate costly column expressions once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose values are computed once per row.

    Catalyst inlines a projected expression into every place that uses it,
    so a record's text or parsed fields would be rebuilt for each filter and
    for each of the nine field columns.  Emitting them from a one-row
    generator makes them plain attributes for everything downstream.
    """
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(row)))
