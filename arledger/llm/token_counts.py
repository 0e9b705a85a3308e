"""Token counts of a document's sections, from one encoding of the whole document.

Sections are not encoded on their own, since a token may reach over a boundary. The tokens'
byte spans are matched with the sections' instead, and a token that crosses a boundary is
given to one section by a stated rule, so the sections' counts add up to the document's.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arledger.llm.text import keyed
from arledger.llm.words import pieces, ranges, text_buffers

#: How the byte-level vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The tokenizer can't search white space of about a million characters. Runs of this length or
#: more are cut out where PATTERN cuts them: before the last character, unless the text ends there.
LONG_BLANK = re.compile(r"[ \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(maxsize=2)
def encoding_of(ranks: bytes, pattern: str):
    """An encoder from a rank file's content, and the bytes in each of its tokens."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    size = np.zeros(max(table.values()) + 1, np.int64)
    size[list(table.values())] = [len(token) for token in table]
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={}), size


def encode(encoding, text: str, pattern: str) -> np.ndarray:
    """The ids of a text's tokens."""
    out, at = [], 0
    for run in LONG_BLANK.finditer(text) if pattern == PATTERN else ():
        end = run.end() - (run.end() < len(text))
        out += [encoding.encode_to_numpy(text[at : run.start()], disallowed_special=()), encoding._encode_single_piece(text[run.start() : end])]
        at = end
    last = encoding.encode_to_numpy(text[at:], disallowed_special=())
    return np.concatenate([*out, last]).astype(last.dtype) if out else last


def attribute(token_end: np.ndarray, token_begin: np.ndarray, begin: np.ndarray, rule: str) -> np.ndarray:
    """The number of the section that each token belongs to. Sections are given by where they
    begin, in order; each ends where the next begins.

    `first`: the section the token begins in. `most`: the one with most of its bytes, the
    earliest on a tie.
    """
    first = np.searchsorted(begin, token_begin, "right") - 1
    if rule == "first":
        return first
    last = np.searchsorted(begin, token_end - 1, "right") - 1
    stop = np.append(begin[1:], np.iinfo(np.int64).max)
    best, most = first.copy(), np.minimum(stop[first], token_end) - token_begin
    crossing = np.flatnonzero(last > first)
    step = 1
    while len(crossing):
        section = first[crossing] + step
        held = np.minimum(stop[section], token_end[crossing]) - begin[section]
        more = held > most[crossing]
        best[crossing[more]], most[crossing[more]] = section[more], held[more]
        crossing, step = crossing[last[crossing] > section], step + 1
    return best


def section_tokens(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text", mark: str = "\n", rule: str = "most", pattern: str = PATTERN) -> DataFrame:
    """A row for every section of every row of `docs`: key, section (from 0), first and end
    (its bytes in the UTF-8 text), tokens, and crossing (how many of them reach over a boundary).

    A section ends after each `mark`, a single ASCII character, and with the text. An empty
    or null text has one section without tokens. `ranks` is the content of a byte-level rank
    file; such files have about a MB, so it travels with the tasks.
    """
    if rule not in ("first", "most") or len(mark.encode()) != 1:
        raise ValueError("rule must be first or most, and mark one ASCII character")
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, size = encoding_of(ranks, pattern)
        for batch in pieces(batches, "text"):
            data, at = text_buffers(batch.column("text"))
            ids = [encode(encoding, t or "", pattern) for t in batch.column("text").to_pylist()]
            end = np.cumsum(size[np.concatenate(ids)]) if ids else np.zeros(0, np.int64)
            token_begin = np.concatenate([[0], end[:-1]]) if len(end) else end
            cuts = np.flatnonzero(data == ord(mark)) + 1
            cuts = np.setdiff1d(cuts, at)
            # Sections of all texts in one sequence: an empty text has a section too.
            row = np.concatenate([np.arange(batch.num_rows), np.searchsorted(at, cuts, "right") - 1])
            begin = np.concatenate([at[:-1], cuts])
            order = np.lexsort((begin, row))
            row, begin = row[order], begin[order]
            stop = np.append(begin[1:], at[-1])
            full = np.flatnonzero(stop > begin)  # empty ones get no tokens
            section = full[attribute(end, token_begin, begin[full], rule)] if len(full) else np.zeros(0, np.int64)
            crosses = (token_begin < begin[section]) | (end > stop[section])
            first = np.searchsorted(row, np.arange(batch.num_rows))
            number = ranges(np.zeros_like(first), np.diff(np.append(first, len(row))))
            counts = [np.bincount(s, minlength=len(row)) for s in (section, section[crosses])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(row)), *(pa.array(x.astype(np.int64)) for x in (number, begin - at[row], stop - at[row], *counts))],
                names=["key", "section", "first", "end", "tokens", "crossing"],
            )

    return rows.mapInArrow(run, keyed(rows, "section long, first long, end long, tokens long, crossing long")).withColumnRenamed("key", key)
