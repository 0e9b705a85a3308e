"""Near-duplicate documents by SimHash fingerprints, found through a Gray-order index.

A text's fingerprint has a bit set where more than half of its shingle hashes have it.
Documents whose fingerprints differ in few bits are linked, and linked documents form
components.

Two fingerprints that differ in at most d bits agree on one of d + 1 bit segments whole, so
every fingerprint goes to one cell per segment and links are looked for inside cells. A
cell over `CELL_ROWS` is dealt to finer cells by splitting its remaining bits in the same
way; no pair is lost by that. Inside a cell the fingerprints are sorted by Gray rank, which
puts codes that share bits side by side. Runs of codes become nodes that hold the bits all
their codes share, each node only those its parent lacks. A search adds up differing bits
on its way down and drops a node, with all its codes, once the sum is over d.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arledger.llm.components import components
from arledger.llm.lookup import looked_up
from arledger.llm.text import keyed
from arledger.llm.words import Words, pieces, ranges
from arledger.session import checkpoint_root

#: Cells with more fingerprints are split further.
CELL_ROWS = 1 << 16
#: Fingerprints searched together, and search steps held in memory at once.
CHUNK_ROWS, STEPS = 1 << 17, 1 << 20
FAN = 8
LANES = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Per text, the bits set in more than half of its `count` hashes from `first` on."""
    out, some = np.zeros(len(count), np.uint64), np.flatnonzero(count)
    if not len(some):
        return out
    first, count = first[some], count[some]
    runs = -(-count // 255)  # a byte can count 255 hashes
    at = np.repeat(first, runs) + 255 * ranges(np.zeros_like(runs), runs)
    of_text = np.cumsum(runs) - runs
    for k in range(8):
        bytes_ = np.add.reduceat((hashes >> np.uint64(k)) & LANES, at).astype("<u8").view(np.uint8).reshape(-1, 8)
        most = 2 * np.add.reduceat(bytes_.astype(np.int64), of_text, axis=0) > count[:, None]
        for lane in range(8):
            out[some] |= most[:, lane].astype(np.uint64) << np.uint64(8 * lane + k)
    return out


def fingerprints_of(column: pa.Array, shingle: int) -> np.ndarray:
    words = Words.of(column)
    joined, start, end = words.joined()
    n, hashed = words.counts, xxhash.xxh64_intdigest
    count = np.where(n > 0, np.maximum(n - shingle + 1, 1), 0)
    begin = ranges(words.row[:-1], count)
    last = np.minimum(begin + shingle, np.repeat(words.row[1:], count)) - 1
    hashes = np.fromiter((hashed(joined[a:b], 42) for a, b in zip(start[begin].tolist(), end[last].tolist())), np.uint64, len(begin))
    return majority_bits(hashes, np.cumsum(count) - count, count)


def with_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """key and fingerprint (a long) of every row. Texts without words, and null, have 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            codes = pa.array(fingerprints_of(batch.column("text"), shingle).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("key"), codes], names=["key", "fingerprint"])

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(run, keyed(rows, "fingerprint long"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the sequence of all Gray codes."""
    codes = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        codes ^= codes >> np.uint64(shift)
    return codes


class GrayIndex:
    """Nodes over the fingerprints of one or more cells."""

    def __init__(self, cell: np.ndarray, codes: np.ndarray):
        self.order = np.lexsort((gray_rank(codes), cell))
        self.codes, cell = codes[self.order], cell[self.order]
        n = len(codes)
        first = np.r_[True, cell[1:] != cell[:-1]]
        begins = np.flatnonzero(first)
        self.cell = np.cumsum(first) - 1  # in the top level, a cell is a node
        place = np.arange(n) - begins[self.cell]
        widest, width, starts = int(place.max()) + 1, FAN, []
        while width < widest * FAN:
            starts.append(np.flatnonzero(place % width == 0))
            width *= FAN
        self.levels, above = [], np.zeros(n, np.uint64)
        for start in reversed(starts):
            shared = ~(np.bitwise_or.reduceat(self.codes, start) ^ np.bitwise_and.reduceat(self.codes, start))
            own = shared & ~above[start]
            end = np.r_[start[1:], n]
            self.levels.append((own, self.codes[start] & own, start, end))
            above = np.repeat(shared, end - start)
        self.levels.append((~above, self.codes & ~above, np.arange(n), np.arange(1, n + 1)))

    def links(self, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions in sorted order, each once, that differ in `most` bits or fewer."""
        n = len(self.codes)
        todo = [(0, np.arange(n), self.cell, np.zeros(n, np.int64))]
        while todo:
            level, code, node, so_far = todo.pop()
            if len(code) > STEPS:
                half = len(code) // 2
                todo += [(level, code[:half], node[:half], so_far[:half]), (level, code[half:], node[half:], so_far[half:])]
                continue
            own, pattern, start, end = self.levels[level]
            so_far = so_far + np.bitwise_count((self.codes[code] & own[node]) ^ pattern[node])
            keep = (so_far <= most) & (end[node] - 1 > code)
            code, node, so_far = code[keep], node[keep], so_far[keep]
            if level + 1 == len(self.levels):
                yield code, node
            elif len(code):
                below = self.levels[level + 1][2]
                child, stop = np.searchsorted(below, start[node]), np.searchsorted(below, end[node])
                size = stop - child
                todo.append((level + 1, np.repeat(code, size), ranges(child, size), np.repeat(so_far, size)))


def join_sets(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give both ends of each link the same label, the smallest of their set. Labels point
    to the first member of their set, before and after."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (next_ := label[label]).tobytes() != label.tobytes():
            label[:] = next_


def _links_in_cells(most: int):
    """A function for mapInArrow over rows sorted by cell: links that join all that belongs
    together in a cell, at most one per fingerprint."""

    def search(part: np.ndarray, cell: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        index = GrayIndex(np.cumsum(np.r_[0, (part[1:] != part[:-1]) | (cell[1:] != cell[:-1])]), codes)
        label = np.arange(len(codes))
        for a, b in index.links(most):
            join_sets(label, a, b)
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.RecordBatch.from_arrays([pa.array(index.codes[i].view(np.int64)) for i in (linked, label[linked])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            held = [np.concatenate([old, new.to_numpy(zero_copy_only=False)]) for old, new in zip(held, batch.columns)]
            if len(held[0]) >= CHUNK_ROWS:
                last = np.flatnonzero((held[0] != held[0][-1]) | (held[1] != held[1][-1]))
                cut = last[-1] + 1 if len(last) else 0  # the last cell may go on
                if cut:
                    yield search(held[0][:cut], held[1][:cut], held[2][:cut].view(np.uint64))
                    held = [x[cut:] for x in held]
        if len(held[0]):
            yield search(held[0], held[1], held[2].astype(np.int64).view(np.uint64))

    return run


def segments(free: int, parts: int) -> list[int]:
    """The set bits of `free`, shared out among `parts` masks."""
    bits = [1 << i for i in range(64) if free >> i & 1]
    return [sum(bits[i * len(bits) // parts : (i + 1) * len(bits) // parts]) for i in range(parts)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _dealt(cells: DataFrame, masks: list[int], parts: int) -> tuple[DataFrame, list[int]]:
    """Each row once per part of the bits that its present mask leaves free."""
    finer = [mask | more for mask in masks for more in segments(~mask & (1 << 64) - 1, parts)]
    table = F.array(*[F.lit(_signed(m)).cast("long") for m in finer])
    parts_of = F.sequence(F.col("part") * parts, F.col("part") * parts + parts - 1)
    rows = cells.select("code", F.explode(parts_of).alias("part"))
    return rows.select("part", F.col("code").bitwiseAND(F.get(table, F.col("part"))).alias("cell"), "code"), finer


def links(codes: DataFrame, distance: int, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to join all that `distance` or
    fewer differing bits connect. `codes` has one column of distinct longs."""
    parts = distance + 1
    cells, masks = _dealt(codes.toDF("code").withColumn("part", F.lit(0)), [0], parts)
    done = []
    while 64 - min(m.bit_count() for m in masks) >= 2 * parts:
        hot = cells.groupBy("part", "cell").count().where(F.col("count") > cell_rows).select("part", "cell").checkpoint()
        if hot.isEmpty():
            break
        done.append(_searched(cells.join(hot, ["part", "cell"], "left_anti"), distance))
        cells, masks = _dealt(cells.join(hot, ["part", "cell"], "left_semi"), masks, parts)
    out = _searched(cells, distance)
    for more in done:
        out = out.union(more)
    return out


def _searched(cells: DataFrame, distance: int) -> DataFrame:
    dealt = cells.select("part", "cell", "code").repartition("part", "cell").sortWithinPartitions("part", "cell")
    return dealt.select(F.col("part").cast("long"), "cell", "code").mapInArrow(_links_in_cells(distance), "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4, cell_rows: int = CELL_ROWS) -> DataFrame:
    """key, fingerprint (16 hexadecimal digits) and component (the smallest key reachable
    over links) for every row of `docs`.

    Words are lower-cased (A-Z) and separated by white space. A text of fewer words than a
    shingle counts as one shingle; a null text or one without words has fingerprint 0 and is
    linked like any other. Repeated rows stay repeated. A null key never names a component
    unless no other key is there.
    """
    checkpoint_root(docs.sparkSession)
    rows = with_fingerprints(docs, key, text, shingle).checkpoint()
    codes = rows.groupBy("fingerprint").agg(F.min("key").alias("least"))
    found = components(links(codes.select("fingerprint"), distance, cell_rows))
    sets = codes.join(found, codes.fingerprint == found.node, "left").select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("set")).checkpoint()
    least = sets.groupBy("set").agg(F.min("least").alias("component"))
    named = looked_up(sets, least, "set").select("fingerprint", "component").checkpoint()
    return looked_up(rows, named, "fingerprint").select(
        F.col("key").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component"
    )
