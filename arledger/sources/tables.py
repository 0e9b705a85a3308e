"""Reading input tables and writing output tables.

Tables live as Parquet under a root folder, one ``<name>.parquet`` per table.
Reads check that the columns a job needs are present before any work starts,
so a renamed upstream column fails fast instead of producing NULLs.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from arledger.sources.stage import storage


class MissingColumnsError(ValueError):
    pass


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def require_columns(df: DataFrame, columns: Iterable[str], table: str = "input") -> DataFrame:
    """Raise when ``df`` lacks any of ``columns`` (compared case-insensitively)."""
    present = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(missing)}")
    return df


def read_table(spark: SparkSession, root: str, name: str,
               required: Iterable[str] = ()) -> DataFrame:
    """Read ``<root>/<name>.parquet`` and check its required columns."""
    df = spark.read.parquet(table_path(root, name))
    return require_columns(df, required, name)


def read_named(spark: SparkSession, table: str, required: Iterable[str] = ()) -> DataFrame:
    """Read a catalog table by name (in any case) and check its required columns."""
    return require_columns(spark.table(table), required, table)


def replace_named(df: DataFrame, table: str) -> None:
    """Replace a catalog table in full; it is created when it doesn't exist."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)


def append(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table; the job commits all files or none."""
    df.write.mode("append").parquet(path)


def append_counted(df: DataFrame, path: str) -> int:
    """Append rows to a Parquet table and return how many the write added.

    The write counts its own rows, so writers that append at the same time
    each get their own number.
    """
    written = Observation()
    append(df.observe(written, F.count(F.lit(1)).alias("n")), path)
    return written.get["n"]


_TABLE_FILE = re.compile(r"(?:[^/]+=[^/]+/)*(?:[^/]+\.parquet|_SUCCESS|\.[^/]*\.crc)")


class NotATableError(ValueError):
    pass


def check_replaceable(path: str) -> None:
    """Refuse to overwrite a folder that holds anything but a Parquet table.

    Replacing a table deletes its files, so the target must be missing, empty,
    or hold only Parquet data files, ``_SUCCESS`` markers and checksums, in
    ``key=value`` partition folders at most.
    """
    for name in _file_names(path):
        if not _TABLE_FILE.fullmatch(name):
            raise NotATableError(f"{path} holds {name!r}; refusing to overwrite a folder "
                                 "that is not a Parquet table")


def _file_names(path: str) -> list[str]:
    """Paths of all files under a folder, relative to it; none when it doesn't exist."""
    filesystem, base = storage(path)
    found = filesystem.get_file_info(FileSelector(base, allow_not_found=True, recursive=True))
    return [f.path[len(base) + 1:] for f in found if f.type == FileType.File]


def overwrite(df: DataFrame, path: str, partition_by: Iterable[str] = (), **options) -> None:
    """Overwrite the Parquet table at ``path`` after checking it is one."""
    check_replaceable(path)
    df.write.mode("overwrite").options(**options).partitionBy(*partition_by).parquet(path)


def replace(df: DataFrame, path: str) -> None:
    """Replace a Parquet table in full; no rows of earlier runs remain."""
    overwrite(df, path)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or an empty frame with ``schema`` when it does not exist."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
