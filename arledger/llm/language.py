"""Language identification of whole texts, also of texts that mix languages.

Letter sequences of labelled texts give every language a probability for each group of
three bytes in a word. A word's script narrows down its languages, a Viterbi search over the words
then finds the most likely languages, with a penalty for every switch, and the language
with most letters is the text's.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arledger.llm.text import keyed
from arledger.llm.words import LOWER, Words, pieces, text_buffers

#: First code point of ranges that hold the letters of one script.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"),
    (0x0700, "other"), (0x0750, "Arabic"), (0x0780, "other"), (0x0860, "Arabic"), (0x0900, "Devanagari"), (0x0980, "other"), (0x0E00, "Thai"), (0x0E80, "other"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "Latin"), (0x2C00, "other"),
    (0x3000, "Han"), (0x3040, "Kana"), (0x3100, "other"), (0x3130, "Hangul"), (0x3190, "other"), (0x31F0, "Kana"), (0x3200, "other"), (0x3400, "Han"), (0xA000, "other"),
    (0xA960, "Hangul"), (0xA980, "other"), (0xAC00, "Hangul"), (0xD800, "other"), (0xF900, "Han"), (0xFB00, "Latin"), (0xFB13, "Armenian"), (0xFB1D, "Hebrew"),
    (0xFB50, "Arabic"), (0xFF00, "Latin"), (0xFF66, "Kana"), (0xFFA0, "Hangul"), (0xFFE0, "other"), (0x20000, "Han"),
]
#: The name "" stands for signs: all that is neither a letter nor a mark on one.
NAMES = sorted({"", *(name for _, name in SCRIPTS)})
SIGNS, MARK = NAMES.index(""), len(NAMES)

BUCKETS = 1 << 15
#: About as many labelled texts of each language are learned from.
TRAINING_ROWS = 20_000
#: Log-probability that a switch of language costs, and the least for a group of letters.
SWITCH, LEAST = 12.0, -14.0
#: Text that is labelled at once, for up to LABEL_LANGS languages; with more of them it is less in
#: proportion. Its words and scores take about 100 times as much memory.
LABEL_BYTES, LABEL_LANGS = 1 << 20, 4
#: A language must have this share of its words in a script to be a candidate for it.
SCRIPT_SHARE = 0.01


@cache
def script_numbers() -> np.ndarray:
    """The script number of every code point; MARK for marks, which have that of their letter."""
    ends = [start for start, _ in SCRIPTS[1:]] + [sys.maxunicode + 1]
    out = np.repeat([NAMES.index(name) for _, name in SCRIPTS], np.diff([0, *ends])).astype(np.uint8)
    kinds = np.array([unicodedata.category(chr(i))[0] for i in range(len(out))])
    return np.where(kinds == "L", out, np.where(kinds == "M", MARK, SIGNS)).astype(np.uint8)


def byte_scripts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The script number of the character that each byte belongs to, in texts that begin at `at`."""
    numbers = script_numbers()
    out = numbers[data]
    lead = np.flatnonzero(data >= 0xC0)
    if not len(lead):
        return out
    a, b, c, d = (np.take(data, lead + i, mode="clip").astype(np.int32) for i in range(4))
    b, c, d = b & 63, c & 63, d & 63
    point = np.select([a < 0xE0, a < 0xF0], [(a & 31) << 6 | b, (a & 15) << 12 | b << 6 | c], (a & 7) << 18 | b << 12 | c << 6 | d)
    script = numbers[point]
    for i, least in enumerate((0xC0, 0xC0, 0xE0, 0xF0)):
        out[lead[a >= least] + i] = script[a >= least]
    if (script == MARK).any():
        first = at[:-1][at[:-1] < len(data)]
        out[first[out[first] == MARK]] = SIGNS
        out = out[np.maximum.accumulate(np.where(out == MARK, 0, np.arange(len(out))))]
    return out


def script_words(column: pa.Array) -> tuple[Words, np.ndarray]:
    """The texts' words and the script number of each. A word is a run of letters of one script;
    signs, of whatever script, are spaces in the words' data."""
    raw, at = text_buffers(column)
    script = byte_scripts(raw, at)
    edge = np.ones(len(raw) + 1, bool)
    edge[1:-1] = script[1:] != script[:-1]
    edge[at] = True
    edges = np.flatnonzero(edge)
    letters = script[edges[:-1]] != SIGNS
    start, end = edges[:-1][letters], edges[1:][letters]
    return Words(np.where(script == SIGNS, np.uint8(32), LOWER[raw]), start, end, np.searchsorted(start, at)), script[start]


def letter_groups(words: Words) -> np.ndarray:
    """For every byte, the bucket of the three bytes around it."""
    data = np.concatenate([[32], words.data, [32]]).astype(np.uint32)
    group = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    return (group * np.uint32(0x9E3779B1) >> np.uint32(32 - 15)).astype(np.int64)


def inside(words: Words) -> np.ndarray:
    """Whether a byte belongs to a word."""
    edge = np.zeros(len(words.data) + 1, np.int8)
    edge[words.start] = 1
    edge[words.end] -= 1
    return np.cumsum(edge[:-1], dtype=np.int8) > 0


@dataclass
class LanguageModel:
    """langs by frequency; scores: per bucket and language; scripts: candidates by script."""

    langs: list[str]
    scores: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: Words, script: np.ndarray) -> np.ndarray:
        """A log-probability for every word and language. Words in a script that no language
        uses favour none."""
        groups, count = letter_groups(words), len(words.start)
        out = np.zeros((count, len(self.langs)), np.float64)
        sums = np.zeros(len(words.data) + 1)
        for k in range(len(self.langs)):
            np.cumsum(self.scores[groups, k], out=sums[1:])
            out[:, k] = sums[words.end] - sums[words.start]
        able = self.scripts[script]
        return np.where(able.any(1)[:, None], np.where(able, out, out.min(1, initial=0)[:, None] + LEAST), 0.0)

    def label(self, words: Words, scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
        """The language number of every word, on each text's best path. All texts of the batch
        take a step together; longer texts stand first, so those still running are a prefix."""
        count, k = words.counts, len(self.langs)
        order = np.argsort(-count, kind="stable")
        first, left = words.row[:-1][order], np.sort(count)[::-1]
        running = np.searchsorted(-left, -np.arange(1, (left[0] if len(left) else 0) + 1), "right")
        best = np.zeros((len(order), k))
        came, own = np.zeros((len(scores), 1), np.int32), np.zeros((len(scores), k), bool)
        for t, n in enumerate(running.tolist()):
            now, at = best[:n], first[:n] + t
            top = now.argmax(1)
            jump = now[np.arange(n), top][:, None] - switch
            stay = now >= jump
            own[at], came[at, 0] = stay, top
            now[:] = np.where(stay, now, jump) + scores[at]
        out, lang = np.zeros(len(scores), np.int32), best.argmax(1)
        for t in range(len(running) - 1, -1, -1):
            n = running[t]
            at = first[:n] + t
            out[at] = lang[:n]
            lang[:n] = np.where(own[at, lang[:n]], lang[:n], came[at, 0])
        return out


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", rows: int = TRAINING_ROWS) -> LanguageModel:
    """Count the letter groups and scripts of each language in about `rows` of its labelled
    texts, or all if it has fewer, chosen by a hash of the text. Every language keeps one at
    least. The counts are made in tasks; only their sums, at most BUCKETS for each language,
    come to the driver."""
    known = labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang")).dropna()
    known = known.withColumn("place", F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)))
    limits = known.groupBy("lang").agg(F.greatest(F.lit(rows * 1e6) / F.count("*"), F.min("place") + 1.0).alias("limit"))
    known = known.join(F.broadcast(limits), "lang").where("place < limit").select("text", "lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in pieces(batches, "text"):
            names = np.array(batch.column("lang").to_pylist(), object)
            for name in sorted(set(names)):
                words, script = script_words(batch.column("text").filter(pa.array(names == name)))
                found = np.bincount(letter_groups(words)[inside(words)], minlength=BUCKETS + len(NAMES))
                found[BUCKETS:] += np.bincount(script, minlength=len(NAMES))
                sums[name] = sums.get(name, 0) + found
        for name, found in sums.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(found[at])], names=["lang", "bucket", "n"])

    counts = known.mapInArrow(run, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    totals = counts[counts.bucket >= BUCKETS].groupby("lang").n.sum()
    langs = sorted(totals.index, key=lambda x: (-totals[x], x))
    table = np.zeros((BUCKETS + len(NAMES), len(langs)))
    table[counts.bucket, counts.lang.map({x: i for i, x in enumerate(langs)}).astype(int)] = counts.n
    groups, scripts = table[:BUCKETS], table[BUCKETS:]
    scores = np.maximum(np.log((groups + 0.1) / (groups.sum(0) + 0.1 * BUCKETS)), LEAST)
    able = scripts / np.maximum(scripts.sum(0), 1) >= SCRIPT_SHARE
    return LanguageModel(langs, scores, able)


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, lang, score, known and spans of every row of `docs`.

    score is the share of the text's letters in words of that language that give evidence for
    it, and known the same for all languages together. spans are runs of words of one language: lang, first and end (word numbers). A text
    without letters, or null, has lang `und`, score and known 0 and no spans. On a tie the language
    that is commoner among the labelled texts wins. A model that has learned no language
    gives `und` to all.
    """
    text_ = F.col(f"`{text}`")
    rows = docs.select(F.col(f"`{key}`").alias("key"), text_.alias("text"), F.coalesce(text_.rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    k = len(model.langs)
    at_once = LABEL_BYTES * LABEL_LANGS // max(k, LABEL_LANGS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*model.langs, "und"], pa.string())
        for batch in pieces(batches, "text", at_once):
            words, script = script_words(batch.column("text"))
            scores = model.word_scores(words, script)
            label = model.label(words, scores)
            row = np.repeat(np.arange(batch.num_rows), words.counts)
            size = (words.end - words.start).astype(np.float64)
            clear = size * scores.any(1)
            shares = np.bincount(row * k + label, clear, batch.num_rows * k).reshape(-1, k)
            total = np.bincount(row, size, batch.num_rows)
            letters = batch.column("letters").to_numpy(zero_copy_only=False).astype(bool)
            best = shares.argmax(1)
            score, known = (np.where(letters, np.minimum(part / np.maximum(total, 1), 1.0), 0.0) for part in (shares[np.arange(len(best)), best], shares.sum(1)))
            begins = np.flatnonzero(np.r_[True, (label[1:] != label[:-1]) | (row[1:] != row[:-1])] & letters[row]) if len(row) else np.zeros(0, int)
            ends = np.append(begins[1:], len(row))
            ends = np.minimum(ends, words.row[row[begins] + 1]) - words.row[row[begins]]
            spans = pa.StructArray.from_arrays([names.take(pa.array(label[begins])), pa.array((begins - words.row[row[begins]]).astype(np.int32)), pa.array(ends.astype(np.int32))], ["lang", "first", "end"])
            at = np.searchsorted(row[begins], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), names.take(pa.array(np.where(letters, best, k))), pa.array(score), pa.array(known), pa.ListArray.from_arrays(pa.array(at), spans)],
                names=["key", "lang", "score", "known", "spans"],
            )

    if not k:
        return rows.select(F.col("key").alias(key), F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("known"), F.array().cast("array<struct<lang:string,first:int,end:int>>").alias("spans"))
    return rows.mapInArrow(run, keyed(rows, "lang string, score double, known double, spans array<struct<lang:string,first:int,end:int>>")).withColumnRenamed("key", key)
