"""Collocations: phrases whose words stand together far more often than chance.

Phrase counts are read from suffix trees of the corpus, cut off after `WORDS` words and
built in parts. One scan for each length finds the phrases that occur often enough, looking
only where both shorter phrases inside them do. The scans keep `TABLES` counters for every
phrase, each in a hash bucket of its own table, so what they find has a fixed size. A rare
phrase passes only if it shares both buckets with frequent ones, and then merely costs time.
Pairs are the prefixes of the trees. They are packed
into groups of about `GROUP_SUFFIXES` suffixes; a pair with more is split by the word after
it. The last scan sends each suffix, cut where it stops being frequent, to its prefix's
group. Counters and suffixes are summed in a task before they are sent, so the texts are read
in one portion per core: more text then adds to the sums and not to their number. A task sorts its suffixes and walks them as a tree, where every node's count is the
sum of its leaves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arledger.llm.words import Words, mix, pieces
from arledger.session import checkpoint_root

WORDS = 5
BUCKET_BITS = 22
TABLES = 2
GROUP_SUFFIXES = 2_000_000
#: Texts of about so many bytes are counted together before anything is sent on.
TEXT_BYTES = 1 << 20
#: So many suffixes are held back to be counted together.
HELD_ROWS = 1 << 19
#: So many neighbouring counters travel together, in the fewest bytes that hold them.
BLOCK = 1 << 12

#: What ends a piece of text, within which phrases lie, and what separates words in it.
STOPS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
GAPS = STOPS | np.isin(np.arange(256), [0x20, 0x09])

#: In suffixes, a tab stands between words, and a vertical tab before the few characters below
#: it. No word holds either, so all suffixes that begin with the same words sort side by side.
LOW = {c: "\v" + chr(c) for c in range(0x09)}


class Runs:
    """The words of a batch of texts: `follows` says whether the next word continues the
    phrase, `phrases` has the keys of the phrases of 1, 2 and more words that begin at each."""

    def __init__(self, batch: pa.RecordBatch):
        self.words = Words.of(batch.column("text"), GAPS)
        keys, n = self.words.keys, len(self.words.start)
        langs = batch.column("lang").dictionary_encode()
        self.names = langs.dictionary.to_pylist()
        self.lang = np.repeat(langs.indices.to_numpy(zero_copy_only=False), self.words.counts)
        of_lang = np.array([xxhash.xxh64_intdigest(name) for name in self.names], np.uint64)[self.lang] if n else keys
        self.keys = mix(keys ^ of_lang)
        stops = np.concatenate([[0], np.cumsum(STOPS[self.words.data])])
        text = np.repeat(np.arange(batch.num_rows), self.words.counts)
        self.follows = np.zeros(n, bool)
        self.follows[:-1] = (stops[self.words.end[:-1]] == stops[self.words.start[1:]]) & (text[:-1] == text[1:])
        self.phrases = [self.keys]
        for k in range(1, WORDS):
            self.phrases.append(mix(self.phrases[-1] * np.uint64(3) + np.append(self.keys[k:], np.zeros(k, np.uint64))[:n]))

    def bucket(self, words: int, table: int = 0) -> np.ndarray:
        """Where phrases of so many words are counted; each table has its own range of buckets."""
        bits = self.phrases[words - 1] >> np.uint64(64 - BUCKET_BITS * (table + 1))
        return (bits & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64) + (table << BUCKET_BITS)

    def frequent(self, filters: list[np.ndarray]) -> list[np.ndarray]:
        """For each filter, where phrases of 1, 2 and more words begin that may be frequent; then,
        where phrases of one word more begin whose parts all may be."""
        found, may = [], np.ones(len(self.keys), bool)
        for words, often in enumerate(filters, 1):
            found.append(may & np.all([_among(often, self.bucket(words, table)) for table in range(TABLES)], axis=0))
            may = self.follows & found[-1] & np.append(found[-1][1:], False)[: len(may)]
        return [*found, may]


def _scan(texts: DataFrame, filters: list[np.ndarray], least: int) -> DataFrame:
    """bucket and n: the buckets of phrases one word longer than there are `filters` that count
    `least` or more. Scans of words also return lang and n, without a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(TABLES << BUCKET_BITS, np.int64), Counter()
        for batch in pieces(batches, "text", TEXT_BYTES):
            runs = Runs(batch)
            may = runs.frequent(filters)[-1]
            for table in range(TABLES):
                np.add.at(counts, runs.bucket(len(filters) + 1, table)[may], 1)
            if not filters:
                totals.update(dict(zip(runs.names, np.bincount(runs.lang, minlength=len(runs.names)).tolist())))
        table = counts.reshape(-1, BLOCK)
        used = np.flatnonzero(table.any(1))
        blocks = [row.astype(np.min_scalar_type(int(row.max()))).tobytes() for row in table[used]]
        yield pa.RecordBatch.from_arrays([
            pa.array([*totals, *[None] * len(used)], pa.string()), pa.array([*totals.values(), *[None] * len(used)], pa.int64()),
            pa.array([*[None] * len(totals), *used.tolist()], pa.int32()), pa.array([*[None] * len(totals), *blocks], pa.binary()),
        ], names=["lang", "n", "block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, totals = {}, Counter()
        for batch in batches:
            for lang, n, block, counts in zip(*(column.to_pylist() for column in batch.columns)):
                if block is None:
                    totals[lang] += n
                else:
                    sums.setdefault(block, np.zeros(BLOCK, np.int64))[:] += np.frombuffer(counts, f"u{len(counts) // BLOCK}")
        yield pa.RecordBatch.from_pydict({"lang": pa.array([*totals], pa.string()), "bucket": pa.nulls(len(totals), pa.int32()), "n": pa.array([*totals.values()], pa.int64())})
        for block, counts in sums.items():
            often = np.flatnonzero(counts >= least)
            yield pa.RecordBatch.from_pydict({"lang": pa.nulls(len(often), pa.string()), "bucket": pa.array(block * BLOCK + often, pa.int32()), "n": pa.array(counts[often])})

    counted = texts.mapInArrow(count, "lang string, n long, block int, counts binary")
    return counted.repartition("block").mapInArrow(add, "lang string, bucket int, n long")


def _filter(buckets: pa.Table) -> np.ndarray:
    """Whether each bucket is among those given, one bit for each, as every task gets a copy."""
    often = np.zeros(TABLES << BUCKET_BITS, bool)
    often[buckets.column("bucket").to_numpy()] = True
    return np.packbits(often, bitorder="little")


def _among(often: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    return (often[buckets >> 3] >> (buckets & 7).astype(np.uint8) & 1).astype(bool)


def packed(buckets: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first group and the number of groups of every bucket; 0 groups for buckets not given.

    Buckets share groups of about `size` suffixes; one with more than that has groups of its own."""
    first, parts = np.zeros(1 << BUCKET_BITS, np.int32), np.zeros(1 << BUCKET_BITS, np.int32)
    large = counts > size
    parts[buckets] = np.where(large, -(-counts // size), 1)
    small, wide = buckets[~large], buckets[large]
    first[small] = np.cumsum(counts[~large]) // size
    used = int(first[small].max()) + 1 if len(small) else 0
    first[wide] = used + np.cumsum(parts[wide]) - parts[wide]
    return first, parts


def _together(held: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Each suffix once, with its summed count."""
    table = pa.Table.from_batches(held).combine_chunks()
    _, one, place = np.unique(table.column("key").to_numpy(), return_index=True, return_inverse=True)
    n = np.bincount(place, table.column("n").to_numpy(), len(one)).astype(np.int64)
    return table.take(pa.array(one)).set_column(table.column_names.index("n"), "n", pa.array(n)).combine_chunks().to_batches()[0]


def _suffixes(texts: DataFrame, filters: list[np.ndarray], first: np.ndarray, parts: np.ndarray) -> DataFrame:
    """group, lang, suffix and n: the suffixes that begin with frequent words, each as long as
    it may be frequent, with how often they occur in a part of the texts."""

    def found(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        runs = Runs(batch)
        frequent = runs.frequent(filters)[:WORDS]
        at = np.flatnonzero(frequent[0])
        if not len(at):
            return None
        more = np.sum([often[at] for often in frequent[1:]], axis=0)
        key, one, n = np.unique(np.stack([p[at] for p in runs.phrases])[more, np.arange(len(at))], return_index=True, return_counts=True)
        at, more = at[one], more[one]
        third = np.where(more > 1, np.append(runs.keys, np.zeros(2, np.uint64))[at + 2], np.uint64(0))
        word, pair = runs.bucket(1)[at], runs.bucket(2)[at]
        group = np.where(more > 0, first[pair] + (third % np.maximum(parts[pair], 1).astype(np.uint64)).astype(np.int64), word % (int(first.max()) + 1))
        text, start, end = runs.words.joined()
        text = text.replace(b" ", b"\t")
        suffixes = [text[a:b].decode("utf-8", "replace") for a, b in zip(start[at].tolist(), end[at + more].tolist())]
        if runs.words.data.min() < 0x09:
            suffixes = [suffix.translate(LOW) for suffix in suffixes]
        return pa.RecordBatch.from_pydict({
            "group": pa.array(group, pa.int32()), "lang": pa.array(runs.names, pa.string()).take(pa.array(runs.lang[at])),
            "suffix": pa.array(suffixes, pa.string()), "n": pa.array(n, pa.int64()), "key": pa.array(key),
        })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in pieces(batches, "text", TEXT_BYTES):
            if (more := found(batch)) is not None:
                held.append(more)
                rows += more.num_rows
            if rows > HELD_ROWS:
                held = [_together(held)]
                if held[0].num_rows > HELD_ROWS // 2:    # the rarest go on, the others may well come again
                    order = np.argsort(-held[0].column("n").to_numpy(), kind="stable")
                    yield held[0].take(pa.array(order[HELD_ROWS // 4:])).drop_columns(["key"])
                    held = [held[0].take(pa.array(order[:HELD_ROWS // 4]))]
                rows = held[0].num_rows
        if held:
            yield _together(held).drop_columns(["key"])

    return texts.mapInArrow(run, "group int, lang string, suffix string, n long")


def _tree_counts(least: int, whole: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """lang, phrase and n of the nodes of the trees whose leaves are the sorted suffixes.

    Other tasks may hold more of a single word, and of a pair in a group from `whole` on.
    All other nodes are complete here, so those that count less than `least` are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, group, path, counts = None, 0, [], []
        out: tuple[list, list, list] = ([], [], [])

        def close(depth: int) -> None:
            while len(path) > depth:
                n = counts.pop()
                if n >= least or len(path) == 1 or len(path) == 2 and group >= whole:
                    for column, value in zip(out, (lang, " ".join(path).replace("\v", ""), n)):
                        column.append(value)
                path.pop()
                if counts:
                    counts[-1] += n

        def closed() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(out[0], pa.string()), pa.array(out[1], pa.string()), pa.array(out[2], pa.int64())], names=["lang", "phrase", "n"])
            for column in out:
                column.clear()
            return batch

        for batch in batches:
            for of, name, suffix, n in zip(*(batch.column(c).to_pylist() for c in ("group", "lang", "suffix", "n"))):
                words, same = suffix.split("\t"), 0
                if name == lang:
                    while same < min(len(words), len(path)) and words[same] == path[same]:
                        same += 1
                close(same)
                lang = name
                if len(words) > 1:
                    group = of
                path += words[same:]
                counts += [0] * (len(path) - len(counts))
                counts[len(words) - 1] += n
            yield closed()
        close(0)
        yield closed()

    return run


def phrase_counts(docs: DataFrame, least: int, text: str = "text", lang: str = "lang", group_suffixes: int = GROUP_SUFFIXES) -> tuple[DataFrame, DataFrame]:
    """lang, phrase and n of all phrases of 1 to 5 words with n >= least; lang and words of all
    languages. Both are written to the checkpoint folder."""
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text"))
    texts = texts.coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    words = _scan(texts, [], least).checkpoint()
    totals = words.where("bucket IS NULL").select("lang", F.col("n").alias("words"))
    filters = [_filter(words.where("bucket IS NOT NULL").select("bucket").toArrow())]
    for length in range(2, WORDS + 1):
        often = _scan(texts, filters, least).where("bucket IS NOT NULL").select("bucket", "n").toArrow()
        filters.append(_filter(often))
        if length == 2:
            pairs = often.filter(pc.field("bucket") < 1 << BUCKET_BITS).sort_by("bucket")
    buckets, counts = pairs.column("bucket").to_numpy(), pairs.column("n").to_numpy()
    first, parts = packed(buckets, counts, group_suffixes)
    whole = int(first[buckets[counts <= group_suffixes]].max(initial=-1)) + 1
    sorted_ = _suffixes(texts, filters, first, parts).repartition("group").sortWithinPartitions("lang", "suffix")
    nodes = sorted_.mapInArrow(_tree_counts(least, whole), "lang string, phrase string, n long")
    return nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least).checkpoint(), totals


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, text: str = "text", lang: str = "lang", group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score: each language's `top` phrases of 2 to 5 words
    that occur `least` times or more.

    A phrase is cut in two where that explains it best: a is its own count, l and r are those
    of the parts, n is the language's number of words, and the score is 1000 a n / (l r),
    rounded down. Phrases that never occur outside a longer one are left out. Words are
    lower-cased (A-Z). A null language counts as `und`, a null text as empty; repeated rows
    count again, and a table without frequent phrases gives no rows.
    """
    counts, totals = phrase_counts(docs, least, text, lang, group_suffixes)
    words = F.split("phrase", " ")
    found = counts.where(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    inner = F.array(*[F.array_join(F.slice("words", start, F.size("words") - 1), " ") for start in (1, 2)])
    covered = found.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "a").distinct()
    kept = found.join(covered, ["lang", "phrase", "a"], "left_anti")
    cuts = kept.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.withColumn("left", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ")).withColumn("right", F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " "))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "words", "l", "r")}
    scored = cuts.drop("words").join(totals, "lang").withColumn("top", exact["a"] * exact["words"] * 1000).withColumn("bottom", exact["l"] * exact["r"])
    scored = scored.withColumn("score", F.expr("top div bottom").cast("long"))
    best = scored.groupBy("lang", "phrase", "a", F.col("words").alias("n")).agg(F.min(F.struct("score", "cut", "l", "r")).alias("b"))
    best = best.select("lang", "phrase", "a", "b.l", "b.r", "n", "b.score")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return best.withColumn("rank", place).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
