"""Joins with a table of unique keys that popular keys don't hold up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: So many keys are looked up without a shuffle. Any other key has less than this share of all rows.
POPULAR = 1_000


def popular(rows: DataFrame, on: str, keys: int = POPULAR) -> DataFrame:
    """The `keys` most frequent values of the column `on`, the same ones each time."""
    return rows.groupBy(on).agg(F.count("*").alias("n")).orderBy(F.desc("n"), on).limit(keys).select(on)


def looked_up(rows: DataFrame, table: DataFrame, on: str, most: DataFrame | None = None) -> DataFrame:
    """The inner join of `rows` with `table`, which has one row for each key.

    The entries of the most frequent keys, never more than `POPULAR`, are broadcast, so their
    rows stay where they are. All others are shuffled by key. `most` has those keys, if they
    are known already. `rows` is read twice: it should be cheap to read.
    """
    most = F.broadcast(popular(rows, on) if most is None else most)
    often = F.broadcast(table.join(most, on, "left_semi"))
    return rows.join(often, on).unionByName(rows.join(most, on, "left_anti").join(table, on))
