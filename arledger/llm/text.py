"""Column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character as it is (`lower` would change É too)."""
    return F.translate(text, UPPER, UPPER.lower())


def fold(key: Column, folds: int) -> Column:
    """The key's fold, 0 to folds - 1, from the CRC-32 of its text; null for a null key."""
    return F.crc32(key.cast("string")) % folds


def in_fold(key: Column, folds: int, number: int) -> Column:
    return F.coalesce(fold(key, folds) == number, F.lit(False))


def keyed(rows: DataFrame, fields: str) -> StructType:
    """The schema of rows that keep the column `key` of `rows`, of whatever type, before `fields`."""
    return StructType([rows.schema["key"], *StructType.fromDDL(fields).fields])
