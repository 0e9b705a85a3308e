"""Word n-gram scores of whole texts from a weighted backoff automaton.

The automaton has a state for every word that was learned and a root. From a word's state
an arc leads on for each word seen after it, weighted with the smoothed probability of the
pair. A failure arc with the backoff weight leads to the root, which has an arc for every
word. A text is read once from left to right: each word takes its arc or, failing that, the
failure arc first, and the logarithms add up.

The whole automaton grows with the corpus, so no task holds it. Documents are dealt to
blocks of bounded size, a block asks for the counts of its own words and pairs, and
reads its texts with the part of the automaton that they can reach. Counts are added up over
ranges of the hashed keys. A key that no other block has needs no answer, as its count is
known where it is used; most pairs are of that kind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arledger.llm.text import keyed
from arledger.llm.words import Words, mix, pieces
from arledger.session import checkpoint_root

#: Text in a block. Its words, pairs and counts take about 30 times as much memory.
BLOCK_BYTES = 12 << 20

#: The end of a text, which is also what the first word follows.
END = np.uint64(1)

#: Pairs, by far the most keys, are told apart by the upper 56 bits of their hash. Words have all 64.
PAIR_BITS = np.uint64(0xFFFFFFFFFFFFFF00)

#: How far a word's state trusts its own pairs: after a word seen c times, the root counts
#: as much as DOUBT * c ** GROWTH observed words. Chosen on held-out text.
DOUBT, GROWTH = 4.0, 0.8


def tokens_of(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of all texts with an end after each text, and their number by text."""
    keys, counts = [], []
    for piece in pieces(iter(pa.table({"text": texts}).to_batches()), "text"):
        words = Words.of(piece.column("text"))
        own = np.full(len(words.keys) + len(words.counts), END)
        own[np.arange(len(words.keys)) + np.repeat(np.arange(len(words.counts)), words.counts)] = words.keys
        keys.append(own)
        counts.append(words.counts + 1)
    return np.concatenate(keys), np.concatenate(counts)


class Block:
    """The distinct words (0) and pairs (1) of a block, sorted by hash, where each token is
    among them, and how often each was learned in this block."""

    def __init__(self, rows: pa.Table):
        tokens, self.counts = tokens_of(rows.column("text"))
        learn = np.repeat(rows.column("learn").to_numpy(), self.counts)
        pairs = mix(np.concatenate([[END], tokens[:-1]]) * np.uint64(0x9E3779B97F4A7C15) + tokens) & PAIR_BITS
        self.keys, self.at, self.own = [], [], []
        for keys in (tokens, pairs):
            distinct, at = np.unique(keys, return_inverse=True)
            self.keys.append(distinct)
            self.at.append(at.astype(np.int32))
            self.own.append(np.bincount(at[learn], minlength=len(distinct)))

    def ranges(self, number: int) -> Iterator[tuple[int, int, slice]]:
        """kind, range and place of the keys in each of `number` equal ranges of hashes."""
        for kind, keys in enumerate(self.keys):
            part = (keys >> np.uint64(32)) * np.uint64(number) >> np.uint64(32)
            cuts = np.searchsorted(part, np.arange(number + 1))
            yield from ((kind, i, slice(a, b)) for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if b > a)


def pack(numbers: np.ndarray) -> bytes:
    """Numbers with their bytes of equal weight together. In small numbers the higher bytes
    are all zeros, which Spark's compression then takes away."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def steps(keys: np.ndarray) -> np.ndarray:
    """Sorted keys as differences, which are smaller; a running sum undoes it."""
    return np.diff(keys, prepend=np.uint64(0))


ASKED = "part long, kind int, block long, keys binary, counts binary"
ANSWERED = "part long, kind int, block long, shared binary, counts binary, tokens long, words long"


def _asking(number: int):
    def run(rows: pa.Table) -> pa.Table:
        block, out = Block(rows), []
        name = rows.column("block")[0].as_py()
        for kind, part, at in block.ranges(number):
            out.append({"part": part, "kind": kind, "block": name, "keys": pack(steps(block.keys[kind][at])), "counts": pack(block.own[kind][at])})
        return pa.Table.from_pylist(out, pa.schema([("part", pa.int64()), ("kind", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())]))

    return run


def _answering(rows: pa.Table) -> pa.Table:
    """For each block, which of its keys other blocks have too, and the counts of those over all
    blocks. The first row also has the range's learned tokens and distinct learned words."""
    asked = rows.to_pylist()
    keys = [np.cumsum(unpack(r["keys"]), dtype=np.uint64) for r in asked]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    own = np.concatenate([unpack(r["counts"]) for r in asked])
    total = np.bincount(at, own, len(distinct)).astype(np.int64)
    held = np.bincount(at, minlength=len(distinct)) > 1
    cuts, out = np.cumsum([0] + [len(k) for k in keys]), []
    for r, a, b in zip(asked, cuts[:-1], cuts[1:]):
        shared = held[at[a:b]]
        out.append({**{k: r[k] for k in ("part", "kind", "block")}, "shared": np.packbits(shared).tobytes(), "counts": pack(total[at[a:b]][shared]), "tokens": 0, "words": 0})
    if asked[0]["kind"] == 0:
        out[0] |= {"tokens": int(total.sum()), "words": int((total > 0).sum())}
    return pa.Table.from_pylist(out, pa.schema([("part", pa.int64()), ("kind", pa.int32()), ("block", pa.int64()), ("shared", pa.binary()), ("counts", pa.binary()), ("tokens", pa.int64()), ("words", pa.int64())]))


def _reading(number: int, learned: int, distinct: int):
    def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(rows)
        answer = {(r["kind"], r["part"]): r for r in answers.to_pylist()}
        for kind, part, at in block.ranges(number):
            r = answer[kind, part]
            shared = np.unpackbits(np.frombuffer(r["shared"], np.uint8), count=at.stop - at.start).astype(bool)
            block.own[kind][at][shared] = unpack(r["counts"])
        words, pairs = (own[at] for own, at in zip(block.own, block.at))
        ends = np.cumsum(block.counts)
        begins = ends - block.counts
        root = (words + 0.5) / (learned + 0.5 * (distinct + 1))
        state = np.concatenate([[0], words[:-1]])
        state[begins] = words[ends - 1]  # the end's count: what a first word follows
        doubt = DOUBT * state.astype(np.float64) ** GROWTH
        arc = np.where(state > 0, (pairs + doubt * root) / np.maximum(state + doubt, 1), root)
        known = np.add.reduceat((words > 0).astype(np.int64), begins)
        base, score = (np.add.reduceat(np.log10(p), begins) for p in (root, arc))
        n = len(begins)
        return pa.table([rows.column("key"), *(pa.array(x) for x in (block.counts, known, np.full(n, learned), base, score))], names=["key", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return run


def text_scores(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """key, n_tokens, n_known, train_tokens, base_score and score of every row of `docs`.

    Tokens are the text's words, A-Z in lower case and separated by white space, and one
    end. The automaton learns from all rows where `learn` is true. score is the text's log10
    probability under it, base_score the one under single words alone, n_known counts tokens
    that were learned, and train_tokens all learned ones. Null texts count as empty: they
    have the end alone. For every state the probabilities of all words and one unknown add
    up to 1.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    total = rows.agg(F.sum(F.octet_length("text").cast("long") + 16)).first()[0] or 0
    number = -(-total // block_bytes) or 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("key", "text"), F.lit(number)))
    answers = rows.groupBy("block").applyInArrow(_asking(number), ASKED).groupBy("part", "kind").applyInArrow(_answering, ANSWERED).checkpoint()
    learned, distinct = answers.agg(F.sum("tokens"), F.sum("words")).first()
    read = _reading(number, learned or 0, distinct or 0)
    fields = keyed(rows, "n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(read, fields).withColumnRenamed("key", key)
