"""The file stage: listing, reading and parsing staged JSON files.

A stage is a folder tree of feed files.  Every file counts, whatever its name
or size, including the names starting with ``_`` or ``.`` and the empty files
that Spark's own file sources leave out.

- ``stage_files`` lists the tree in tasks into a table of files.  The table is
  never collected; jobs filter it and join it like any other.
- ``stage_lines`` reads the files of such a table.  Files are cut into splits
  of ``SPLIT_BYTES`` that tasks read side by side.  A line belongs to the split
  it begins in.  Files of several splits have their lines counted first, so
  that every line carries its number in the file.
- ``file_status`` sums up a file from its parsed lines.  Only one small row per
  file and task is shuffled.

A file's lines are the pieces between newline characters.  A line is blank
when it is empty after trimming white space; a record is a non-blank line
that parses as one JSON object; any other non-blank line is corrupt, and a
feed load rejects a file holding one.

Tasks reach storage through Arrow's file systems: mounted folders, S3, Google
Cloud Storage, Azure and HDFS.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from arledger.session import checkpoint_root

WHITESPACE = " \t\n\r\x0b\x0c"

#: A file's bytes are read in splits of this size, and a split in pieces of READ_BYTES.
SPLIT_BYTES = 64 << 20
READ_BYTES = 4 << 20
#: Reading a file costs about as much as so many bytes more.
OPEN_BYTES = 64 << 10
#: Splits of about so many bytes together make one task.
TASK_BYTES = 128 << 20
BATCH_ROWS = 20_000

#: A task lists so many entries, then hands the folders it hasn't come to on to other tasks.
LISTED = 20_000
#: Up to so many names of rejected files are sent to every task; more are joined by a shuffle.
BROADCAST_FILES = 100_000

ENTRY_FIELDS = "root STRING, filename STRING, uploadtime TIMESTAMP, size BIGINT"


def storage(root: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system holding ``root``, and the folder's path there."""
    if "://" not in root and not root.startswith("file:"):
        return arrow_fs.LocalFileSystem(), root.rstrip("/")
    if root.startswith("file:"):
        return arrow_fs.LocalFileSystem(), "/" + root[len("file:"):].strip("/")
    filesystem, base = arrow_fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))
    return filesystem, base.rstrip("/")


def _entries(root: str, found: list[tuple[str, arrow_fs.FileInfo | None]]) -> pa.RecordBatch:
    times = [0 if f is None else (f.mtime_ns or 0) // 1_000_000 * 1000 for _, f in found]
    return pa.RecordBatch.from_pydict({
        "root": [root] * len(found), "filename": [name for name, _ in found],
        "uploadtime": pa.array(times, pa.timestamp("us", "UTC")),
        "size": pa.array([None if f is None else f.size for _, f in found], pa.int64())})


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The files under the given folders, and without a size the folders left to list."""
    listed = 0
    for batch in batches:
        for root, top in zip(batch.column("root").to_pylist(), batch.column("filename").to_pylist()):
            filesystem, base = storage(root)
            folders = deque([top])
            while folders and (listed < LISTED or len(folders) == 1 and folders[0] == top):
                folder = folders.popleft()
                found = filesystem.get_file_info(arrow_fs.FileSelector(f"{base}/{folder}".rstrip("/") or "/"))
                listed += len(found)
                named = [(f"{folder}/{f.base_name}".lstrip("/"), f) for f in found]
                folders.extend(name for name, f in named if f.type == arrow_fs.FileType.Directory)
                files = [(name, f) for name, f in named if f.type != arrow_fs.FileType.Directory]
                for at in range(0, len(files), BATCH_ROWS):
                    yield _entries(root, files[at:at + BATCH_ROWS])
            if folders:
                yield _entries(root, [(folder, None) for folder in folders])


def stage_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file under ``root``: root, filename (stage-relative path), uploadtime, size.

    The listing is written to the checkpoint folder, so everything a job derives
    from it sees the same files.
    """
    checkpoint_root(spark)
    folders = spark.createDataFrame([(root, "")], "root STRING, filename STRING").coalesce(1)
    files = None
    while files is None or not folders.isEmpty():
        found = folders.mapInArrow(_list_folders, ENTRY_FIELDS).checkpoint()
        some = found.where(F.col("size").isNotNull())
        files = some if files is None else files.unionByName(some)
        folders = (found.where(F.col("size").isNull()).select("root", "filename")
                   .repartition(spark.sparkContext.defaultParallelism))
    return files


def _spread(rows: DataFrame, n_bytes: int) -> DataFrame:
    """The rows dealt out for reading, so that a task gets about ``TASK_BYTES``."""
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism,
                                -(-n_bytes // TASK_BYTES)))


def _newline(file: pa.NativeFile, at: int, end: int) -> int:
    """Where the first newline from ``at`` on is, or ``end``."""
    while at < end:
        piece = file.read_at(min(READ_BYTES, end - at), at)
        if not piece:
            return end
        found = piece.find(b"\n")
        if found >= 0:
            return at + found
        at += len(piece)
    return end


def _text_pieces(file: pa.NativeFile, start: int, end: int, size: int) -> Iterator[bytes]:
    """The lines that begin from ``start`` to before ``end``, in pieces of whole lines.

    The newline between two pieces is left out.  A file that ends in a newline
    has a last, empty line, which belongs to its last split.
    """
    last = end >= size
    if start:
        start = _newline(file, start - 1, size) + 1
        if start > size or (start >= end and not last):
            return
    if not last:
        end = _newline(file, end - 1, size)
    held = bytearray()
    while start < end:
        piece = file.read_at(min(READ_BYTES, end - start), start)
        if not piece:
            break
        start += len(piece)
        cut = piece.rfind(b"\n")
        if cut < 0:
            held += piece
        else:
            held += piece[:cut]
            yield bytes(held)
            held = bytearray(piece[cut + 1:])
    yield bytes(held)


def _splits_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, pa.NativeFile]]:
    for batch in batches:
        for split in batch.to_pylist():
            filesystem, base = storage(split["root"])
            with filesystem.open_input_file(f"{base}/{split['filename']}") as file:
                yield split, file


def _ends(split: dict, split_bytes: int) -> tuple[int, int, int]:
    start = split["split"] * split_bytes
    return start, min(start + split_bytes, split["size"]), split["size"]


def _count_lines(split_bytes: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, file in _splits_of(batches):
            lines = sum(piece.count(b"\n") + 1 for piece in _text_pieces(file, *_ends(split, split_bytes)))
            yield pa.RecordBatch.from_pydict({
                "filename": [split["filename"]], "split": pa.array([split["split"]], pa.int64()),
                "lines": pa.array([lines], pa.int64())})
    return count


def _read_lines(split_bytes: int, carried: dict[str, pa.DataType]):
    def batch(parts: list[tuple[dict, int, int]], lines: list[str]) -> pa.RecordBatch:
        of = pa.array(np.repeat(np.arange(len(parts)), [n for _, _, n in parts]))
        columns = {name: pa.array([split[name] for split, _, _ in parts], kind).take(of)
                   for name, kind in carried.items()}
        numbers = np.concatenate([np.arange(first, first + n) for _, first, n in parts])
        return pa.RecordBatch.from_pydict(columns | {"line_no": pa.array(numbers, pa.int64()),
                                                     "line": pa.array(lines, pa.string())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, lines, held = [], [], 0
        for split, file in _splits_of(batches):
            first = split["first_line"]
            for piece in _text_pieces(file, *_ends(split, split_bytes)):
                found = piece.decode("utf-8", errors="replace").split("\n")
                parts.append((split, first, len(found)))
                lines += found
                first += len(found)
                held += len(piece)
                if held >= READ_BYTES or len(lines) >= BATCH_ROWS:
                    yield batch(parts, lines)
                    parts, lines, held = [], [], 0
        if parts:
            yield batch(parts, lines)
    return read


def _carried(files: DataFrame) -> StructType:
    """The columns of a table of files that its lines keep."""
    return StructType([f for f in files.schema if f.name not in ("root", "size")])


def _splits(files: DataFrame, split_bytes: int) -> DataFrame:
    last = F.floor((F.col("size") - 1) / F.lit(split_bytes)).cast("bigint")
    return files.where("size > 0").select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("split"))


def _total(files: DataFrame) -> tuple[int, int]:
    """The bytes to read, opening the files included, and the size of the largest file."""
    total, largest = files.agg(F.sum(F.col("size") + OPEN_BYTES), F.max("size")).first()
    return int(total or 0), int(largest or 0)


def stage_lines(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Every line of the given files: filename, uploadtime, line_no (from 1), line.

    ``files`` is ``stage_files`` or a part of it.  Columns added to it come along.
    Empty files have no lines.
    """
    total, largest = _total(files)
    splits = _splits(files, split_bytes).withColumn("first_line", F.lit(1).cast("bigint"))
    if largest > split_bytes:
        cut = _spread(splits.where(F.col("size") > split_bytes), total)
        counted = cut.mapInArrow(_count_lines(split_bytes), "filename STRING, split BIGINT, lines BIGINT")
        before = Window.partitionBy("filename").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
        first = counted.select("filename", "split", F.sum("lines").over(before).alias("before"))
        splits = splits.join(first, ["filename", "split"], "left").withColumn(
            "first_line", F.coalesce("before", F.lit(0)) + 1).drop("before")
    fields = _carried(files)
    arrow = {f.name: to_arrow_type(f.dataType) for f in fields}
    return _spread(splits, total).mapInArrow(
        _read_lines(split_bytes, arrow), StructType([*fields, *StructType.fromDDL("line_no BIGINT, line STRING")]))


def _blank(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITESPACE)) == ""


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Add ``blank`` and ``raw``: the line as a variant when it is exactly one JSON object.

    The parser stops after the first value and ignores what follows.  So the line is parsed
    as the first of two array elements, and the second, a hash of the line, must come through.
    The parse is a column of its own, so that it runs once a line.
    """
    text = F.concat(F.lit("["), F.col("line"), F.lit(',"'), F.md5("line"), F.lit('"]'))
    both = lines.withColumn("both", F.try_variant_get(F.try_parse_json(text), "$", "array<variant>"))
    whole = ((F.size("both") == 2)
             & (F.try_variant_get(F.get("both", F.lit(1)), "$", "string") == F.md5("line")))
    starts = F.startswith(F.btrim("line", F.lit(WHITESPACE)), F.lit("{"))
    return both.select(*lines.columns, _blank(F.col("line")).alias("blank"),
                       F.when(starts & whole, F.get("both", F.lit(0))).alias("raw"))


def _read_whole(carried: dict[str, pa.DataType]):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, file in _splits_of(batches):
            yield pa.RecordBatch.from_pydict(
                {name: pa.array([split[name]], kind) for name, kind in carried.items()}
                | {"line": [file.read().decode("utf-8", errors="replace")]})
    return read


def parsed_arrays(files: DataFrame) -> DataFrame:
    """The elements of files that hold one JSON array of objects, in the form of ``parsed_lines``.

    ``line_no`` is the element's place.  A file that holds anything else gives one corrupt
    row without a number.  Such a file is one JSON value, so it must fit into one.
    """
    fields = _carried(files)
    whole = _spread(files.where("size > 0"), _total(files)[0]).mapInArrow(
        _read_whole({f.name: to_arrow_type(f.dataType) for f in fields}),
        StructType([*fields, *StructType.fromDDL("line STRING")]))
    names = [f.name for f in fields]
    elements = whole.select(*names, F.try_variant_get(F.try_parse_json("line"), "$", "array<variant>").alias("found"))
    valid = F.forall("found", lambda v: F.startswith(F.schema_of_variant(v), F.lit("OBJECT")))
    kept = elements.select(*names, F.when(valid, F.col("found")).alias("found"))
    placed = kept.select(*names, F.col("found").isNull().alias("bad"), F.posexplode_outer("found").alias("place", "raw"))
    return placed.where("bad OR place IS NOT NULL").select(
        *names, (F.col("place") + 1).cast("bigint").alias("line_no"), F.lit(None).cast("string").alias("line"),
        F.lit(False).alias("blank"), "raw")


def file_status(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file: filename, uploadtime, n_lines, n_blank, n_records, n_corrupt, first_bad_line.

    ``lines`` are the parsed lines of ``files``.  Columns added to the files come along.
    """
    names = _carried(files).names
    corrupt = ~F.col("blank") & F.col("raw").isNull()
    counted = lines.groupBy(*names).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count(F.when(F.col("blank"), 1)).alias("n_blank"),
        F.count("raw").alias("n_records"), F.count(F.when(corrupt, 1)).alias("n_corrupt"),
        F.min(F.when(corrupt, F.col("line_no"))).alias("first_bad_line"))
    nothing = [F.lit(0).cast("bigint").alias(c) for c in ("n_lines", "n_blank", "n_records", "n_corrupt")]
    empty = files.where("size = 0").select(*names, *nothing, F.lit(None).cast("bigint").alias("first_bad_line"))
    return counted.unionByName(empty)


def loadable_records(lines: DataFrame, status: DataFrame) -> DataFrame:
    """Records of files with no corrupt line: the columns of ``lines`` but ``line`` and ``blank``.

    ``status`` is counted here, so it should be kept (a checkpoint or a table).
    """
    records = lines.where(F.col("raw").isNotNull()).drop("line", "blank")
    bad = status.where("n_corrupt > 0").select("filename", "uploadtime")
    n_bad = bad.count()
    if n_bad == 0:
        return records
    return records.join(F.broadcast(bad) if n_bad <= BROADCAST_FILES else bad, ["filename", "uploadtime"], "left_anti")


def _hash_splits(split_bytes: int):
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, file in _splits_of(batches):
            start, end, _ = _ends(split, split_bytes)
            digest = hashlib.sha256()
            for at in range(start, end, READ_BYTES):
                digest.update(file.read_at(min(READ_BYTES, end - at), at))
            yield pa.RecordBatch.from_pydict({"filename": [split["filename"]], "split": [split["split"]],
                                              "digest": [digest.hexdigest()]})
    return digests


def file_digests(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """filename, size and digest; the digest is equal for files of equal bytes.

    It is the SHA-256 of the digests of the file's splits, so a large file is read by many tasks.
    """
    hashed = _spread(_splits(files, split_bytes), _total(files)[0]).mapInArrow(
        _hash_splits(split_bytes), "filename STRING, split BIGINT, digest STRING")
    parts = F.sort_array(F.collect_list(F.struct("split", "digest")))
    whole = hashed.groupBy("filename").agg(
        F.sha2(F.array_join(F.transform(parts, lambda p: p["digest"]), ","), 256).alias("digest"))
    return files.select("filename", "size").join(whole, "filename", "left").select(
        "filename", "size", F.coalesce("digest", F.lit("")).alias("digest"))
