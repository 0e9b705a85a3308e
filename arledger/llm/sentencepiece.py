"""SentencePiece encoding and decoding over whole tables, by a batched Viterbi search.

A text is cut where no piece can reach across, which leaves mostly single words, and each
distinct word is encoded once per batch. Words of equal length advance together, and long
ones, which rarely have the same length, are padded to one: at every
character, hashes of the substrings that end there are looked up among the sorted piece
keys, and the best last piece is kept as a back pointer.

For a unigram model the best path has the largest sum of scores. A BPE model has no such
sum: its result is what merging neighbours in order of score leaves. A sequence is that
result exactly if every two neighbours in it stay apart when merged alone, so there the search
goes over the paths whose neighbours stay apart. The ids equal those of the sentencepiece
library.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arledger.llm.words import mix, pieces, powers, ranges

SPACE = "▁"
#: Encoded words kept per Python worker, in two generations.
CACHE_WORDS = 250_000
#: Words of more characters are brought to a common length by padding, an eighth at most.
LONG_WORD = 32
#: Still longer ones are searched in stretches that overlap.
STRETCH, OVERLAP = 512, 128
#: Characters of the words that are searched at once.
SEARCH_CHARS = 1 << 16
#: Bytes of text encoded, and ids decoded, at once.
TEXT_BYTES, IDS = 2 << 20, 1 << 17
NONE = -np.inf
#: Upper bits of a hash that lead to its place in a table.
SLOT_BITS = 19


def char_keys(chars: np.ndarray) -> np.ndarray:
    return mix(chars.astype(np.uint64) + np.uint64(1))


def is_bpe(model: bytes) -> bool:
    """Reads the model type: field 3 of the trainer's settings, which are field 2."""

    def fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
        at = 0

        def number() -> int:
            nonlocal at
            value = shift = 0
            while True:
                byte, at = data[at], at + 1
                value, shift = value | (byte & 127) << shift, shift + 7
                if byte < 128:
                    return value

        while at < len(data):
            field, kind = divmod(number(), 8)
            if kind == 0:
                yield field, number()
            else:
                size = number() if kind == 2 else 4 if kind == 5 else 8
                yield field, data[at : at + size]
                at += size

    settings = b"".join(v for f, v in fields(model) if f == 2)
    return next((v for f, v in fields(settings) if f == 3), 1) == 2


def padded(length: int) -> int:
    """The common length for words of this length."""
    step = max(1, 1 << length.bit_length() - 4) if length > LONG_WORD else 1
    return -(-length // step) * step


class Pieces:
    """The pieces of a model file, ready for encoding and decoding."""

    def __init__(self, model: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bpe, n = is_bpe(model), library.get_piece_size()
        texts = [library.id_to_piece(i) for i in range(n)]
        plain = [i for i in range(n) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        self.score = np.array([library.get_score(i) for i in range(n)])
        self.unknown, self.unknown_score = library.unk_id(), self.score[plain].min() - 10
        self.byte_ids = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.has_bytes = all(library.is_byte(int(i)) for i in self.byte_ids)
        # What a piece decodes to: bytes end to end, and where each piece's begin.
        raw = [b"" if library.is_control(i) else bytes([int(t[3:5], 16)]) if library.is_byte(i) else " ⁇ ".encode() if library.is_unknown(i) else t.replace(SPACE, " ").encode() for i, t in enumerate(texts)]
        self.raw, self.raw_size = np.frombuffer(b"".join(raw), np.uint8), np.array([len(r) for r in raw])
        self.raw_start = np.cumsum(self.raw_size) - self.raw_size
        self.longest = max(len(texts[i]) for i in plain)
        self.size = np.array([len(t) for t in texts])
        self.hash = np.zeros(n, np.uint64)
        for i in plain:
            self.hash[i] = self.prefix_sums(np.array([[ord(c) for c in texts[i]]]))[0, -1]
        order = np.array(sorted(plain, key=lambda i: self.hash[i]))
        self.keys, self.ids = self.hash[order], order
        self._index()
        self.by_text = {texts[i]: i for i in plain}
        # A word begins at a space and holds none later, unless some piece does.
        inner = any(SPACE in texts[i].lstrip(SPACE) for i in plain)
        lines = any("\n" in texts[i] for i in plain)
        self.words = re.compile(".+" if inner and lines else f"{SPACE}*[^{SPACE}]+|{SPACE}+" if lines else f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+", re.S)
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        if self.bpe:
            self._merge_steps(texts, plain)

    @staticmethod
    def prefix_sums(chars: np.ndarray) -> np.ndarray:
        """Per row, hash sums up to each character. The hash of a substring is a difference
        of two, shifted to the substring's place."""
        up, _ = powers(chars.shape[1] + 1)
        sums = np.zeros((len(chars), chars.shape[1] + 1), np.uint64)
        np.cumsum(char_keys(chars) * up[: chars.shape[1]], axis=1, out=sums[:, 1:])
        return sums

    def _index(self) -> None:
        """Where the sorted keys with each value of the upper bits begin."""
        upper = self.keys >> np.uint64(64 - SLOT_BITS)
        self.slots = np.searchsorted(upper, np.arange(1 << SLOT_BITS)).astype(np.int32)
        self.most_in_slot = int(np.bincount(upper.astype(np.int64)).max())
        self.keys, self.ids = np.append(self.keys, np.uint64(2**64 - 1)), np.append(self.ids, -1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The ids of the pieces with these hashes, or -1."""
        at = self.slots[keys >> np.uint64(64 - SLOT_BITS)]
        for _ in range(self.most_in_slot):
            at = at + (self.keys[at] < keys)
        return np.where(self.keys[at] == keys, self.ids[at], -1)

    def _merge_steps(self, texts: list[str], plain: list[int]) -> None:
        """For every piece, the score of each merge that builds it, with the last and the first
        symbol that stand at its ends before the merge."""
        steps = self.longest
        self.next_score = np.full((len(texts), steps + 1), NONE)
        self.tail = np.tile(np.arange(len(texts))[:, None], (1, steps + 1))
        self.head = self.tail.copy()
        find, score = self.by_text.get, self.score
        for i in plain:
            parts, n = list(texts[i]), 0
            while len(parts) > 1:
                joins = [(score[j], -k) for k in range(len(parts) - 1) if (j := find(parts[k] + parts[k + 1])) is not None]
                if not joins:
                    break
                best, k = max(joins)
                self.next_score[i, n], self.head[i, n], self.tail[i, n] = best, find(parts[0], -1), find(parts[-1], -1)
                parts[-k : 2 - k], n = [parts[-k] + parts[1 - k]], n + 1
        self.pairs, self.pair_apart = np.full(1 << SLOT_BITS, -1), np.zeros(1 << SLOT_BITS, bool)

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the characters of both pieces together gives just these two."""
        pairs = left.astype(np.int64) << 32 | right
        slot = (mix(pairs) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)  # known pairs; a new one takes an old one's place
        out, new = self.pair_apart[slot], np.flatnonzero(self.pairs[slot] != pairs)
        if len(new):
            added, first, back = np.unique(pairs[new], return_index=True, return_inverse=True)
            found = self._merged_apart(added >> 32, added & 0xFFFFFFFF)
            out[new] = found[back]
            slot, first_place = np.unique(slot[new][first], return_index=True)
            self.pairs[slot], self.pair_apart[slot] = added[first_place], found[first_place]
        return out

    def _merged_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Runs the merges of both pieces side by side, best score first and then leftmost,
        and looks for one across the border that comes first."""
        up, _ = powers(self.longest + 1)
        out, todo = np.ones(len(left), bool), np.arange(len(left))
        a, b = np.zeros(len(left), np.int64), np.zeros(len(left), np.int64)
        while len(todo):
            x, y = left[todo], right[todo]
            tail, head = self.tail[x, a[todo]], self.head[y, b[todo]]
            across = self.find(self.hash[tail] + self.hash[head] * up[self.size[tail]])
            score = np.where(across >= 0, self.score[across], NONE)
            of_left, of_right = self.next_score[x, a[todo]], self.next_score[y, b[todo]]
            joined = (score > of_left) & (score >= of_right) & (across >= 0)
            out[todo[joined]] = False
            go_left = of_left >= of_right
            a[todo[go_left]] += 1
            b[todo[~go_left]] += 1
            todo = todo[~joined & (np.maximum(of_left, of_right) > NONE)]
        return out

    def search(self, chars: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The pieces of words, one a row, padded to equal length: at every end on the best path
        the piece's id (-1: a character that is no piece), and elsewhere -2."""
        n, length = chars.shape
        sums, (_, down) = self.prefix_sums(chars), powers(length + 1)
        last = np.full((n, length + 1), -1)
        total = np.zeros((n, length + 1))
        taken = np.zeros((n, length + 1), np.int64)
        for end in range(1, length + 1):
            begin = np.arange(max(0, end - self.longest), end)
            ids = self.find((sums[:, end, None] - sums[:, begin]) * down[begin])
            known = ids >= 0
            allowed = known.copy()
            allowed[:, -1] = True  # a single character always will do
            if self.bpe:
                row, col = np.nonzero(known & (known.sum(1) > 1)[:, None] & (begin > 0))
                before = last[row, begin[col]]
                check = before >= 0
                allowed[row[check], col[check]] = self.apart(before[check], ids[row[check], col[check]])
                score = np.where(allowed, 0.0, NONE)
            else:
                score = np.where(allowed, total[:, begin] + np.where(known, self.score[ids], self.unknown_score), NONE)
            best = score.argmax(1)
            rows = np.arange(n)
            total[:, end], last[:, end], taken[:, end] = score[rows, best], ids[rows, best], end - begin[best]
        path, end = np.full((n, length), -2), sizes.copy()
        rows = np.arange(n)
        while len(rows):
            path[rows, end[rows] - 1] = last[rows, end[rows]]
            end[rows] -= taken[rows, end[rows]]
            rows = rows[end[rows] > 0]
        return path

    def search_stretches(self, word: str) -> np.ndarray | None:
        """The path of a long word, from stretches searched side by side; null if two don't meet.

        Pieces whose neighbours all stay apart are the BPE result, wherever the search began. So
        a stretch may go over into the next where both have a border and the pieces at it
        stay apart."""
        chars = np.frombuffer((word + "\0" * (STRETCH + OVERLAP)).encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = np.arange(0, len(word), STRETCH)
        sizes = np.minimum(STRETCH + OVERLAP, len(word) - starts)
        rows = chars[starts[:, None] + np.arange(STRETCH + OVERLAP)]
        some = 8 * SEARCH_CHARS // rows.shape[1]
        paths = np.concatenate([self.search(rows[at : at + some], sizes[at : at + some]) for at in range(0, len(rows), some)])
        out, at = np.full(len(word), -2), 0
        for start, here, there, size in zip(starts.tolist(), paths, paths[1:], sizes[1:].tolist()):
            ends = np.flatnonzero(there != -2)
            borders = np.flatnonzero((here[STRETCH - 1 :] != -2) & np.append(True, there[:OVERLAP] != -2))
            borders = borders[borders < size]
            left, right = here[STRETCH - 1 + borders], there[ends[np.searchsorted(ends, borders)]]
            meet = borders[(left < 0) | (right < 0) | self.apart(np.maximum(left, 0), np.maximum(right, 0))]
            if not len(meet):
                return None
            stop = start + STRETCH + int(meet[0])
            out[at:stop], at = here[at - start : stop - start], stop
        out[at:] = paths[-1][at - starts[-1] : len(word) - starts[-1]]
        return out

    def learn(self, words: list[str]) -> None:
        """Encode words that are not in the cache yet."""
        by_length: dict[int, list[str]] = {}
        for word in words:
            by_length.setdefault(padded(len(word)), []).append(word)
        for length, group in by_length.items():
            if self.bpe and length > 4 * STRETCH:
                group = [word for word in group if not self._learn_long(word)]
            rows = max(1, SEARCH_CHARS // length)
            for at in range(0, len(group), rows):
                some = group[at : at + rows]
                sizes = np.full(len(some), length)
                if length > LONG_WORD:
                    sizes = np.array([len(word) for word in some])
                joined = "".join(some if length <= LONG_WORD else [word.ljust(length, "\0") for word in some])
                chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(some), length)
                path = self.search(chars, sizes)
                odd = (path == -1).any(1)
                used = path >= 0
                ends = np.cumsum(used.sum(1)) * 4
                data = path[used].astype("<i4").tobytes()
                ends = ends.tolist()
                self.cache.update(zip(some, [data[begin:end] for begin, end in zip([0, *ends], ends)]))
                for i in np.flatnonzero(odd).tolist():
                    self.cache[some[i]] = self._with_unknown(some[i], path[i])

    def _learn_long(self, word: str) -> bool:
        path = self.search_stretches(word)
        if path is not None:
            self.cache[word] = self._with_unknown(word, path) if (path == -1).any() else path[path >= 0].astype("<i4").tobytes()
        return path is not None

    def _with_unknown(self, word: str, path: np.ndarray) -> bytes:
        """A character that is no piece becomes its bytes' pieces, or the unknown piece."""
        ids: list[int] = []
        for char, i in zip(word, path.tolist()):
            if i == -1:
                ids += self.byte_ids[list(char.encode())].tolist() if self.has_bytes else [self.unknown]
            elif i >= 0:
                ids.append(i)
        return np.array(ids, "<i4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit numbers."""
        cut = [self.words.findall((" " + t).replace(" ", SPACE)) if t else [] for t in texts]
        new = set().union(*cut).difference(self.cache)
        if len(self.cache) + len(new) > CACHE_WORDS // 2:
            self.older, self.cache = self.cache, {}
            new = set().union(*cut)
        again = new.intersection(self.older)
        self.cache.update((word, self.older[word]) for word in again)
        self.learn(sorted(new - again))
        return [b"".join(map(self.cache.__getitem__, words)) for words in cut]

    def decode(self, ids: np.ndarray, row: np.ndarray) -> list[str]:
        """The texts of id lists, given end to end; row: where each begins, and the end."""
        size = self.raw_size[ids]
        data = self.raw[ranges(self.raw_start[ids], size)].tobytes()
        end = np.concatenate([[0], np.cumsum(size)])[row].tolist()
        texts = (data[a:b].decode("utf-8", "replace") for a, b in zip(end, end[1:]))
        return [t[1:] if t.startswith(" ") else t for t in texts]


@lru_cache(maxsize=2)
def pieces_of(model: bytes) -> Pieces:
    return Pieces(model)


def encoded_texts(table: Pieces, texts: pa.Array) -> pa.ListArray:
    """The ids of each text; null for null."""
    data = table.encode([t or "" for t in texts.to_pylist()])
    ends = np.cumsum([0] + [len(d) // 4 for d in data]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(data), "<i4")), mask=texts.is_null() if texts.null_count else None)


def decoded_ids(table: Pieces, whole: pa.ListArray) -> pa.Array:
    """What each list of ids stands for; null for null. About IDS ids are worked on at once."""
    ends, at, out = np.cumsum(whole.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)), 0, []
    while at < len(whole):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + IDS, "right")))
        lists, at = whole.slice(at, stop - at), stop
        row = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
        texts = table.decode(lists.flatten().to_numpy(zero_copy_only=False), row)
        out.append(pa.array([t if ok else None for t, ok in zip(texts, lists.is_valid().to_pylist())], pa.string()))
    return pa.concat_arrays(out) if out else pa.array([], pa.string())


def _replaced(docs: DataFrame, source: Column, dropped: list[str], added: dict[str, str], make: Callable[[pa.RecordBatch], Iterator[list[pa.Array]]]) -> DataFrame:
    """`docs` without the columns `dropped` and with those of `added` (names and types), which
    `make` gives for pieces of a batch whose last column is `source`."""
    gone = {c.lower() for c in [*dropped, *added]}
    rest = [c for c in docs.columns if c.lower() not in gone]
    names = [f"c{i}" for i in range(len(rest))]
    rows = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(rest, names)], source.alias("source"))
    new = [f"new{i}" for i in range(len(added))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in make(batch):
                yield pa.RecordBatch.from_arrays(columns, names=[*names, *new])

    fields = [f"{n} {t}" for n, t in [*rows.dtypes[:-1], *zip(new, added.values())]]
    return rows.mapInArrow(run, ", ".join(fields)).toDF(*rest, *added)


def encoded(docs: DataFrame, model: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """`docs` with the column `ids` (which it replaces): the text's piece ids, without begin
    and end marks. Null texts have null, empty texts no ids. `model` is the content of a
    SentencePiece model file; such files have a few MB, so it travels with the tasks."""

    def make(batch: pa.RecordBatch) -> Iterator[list[pa.Array]]:
        for piece in pieces(iter([batch]), "source", TEXT_BYTES):
            yield [*piece.columns[:-1], encoded_texts(pieces_of(model), piece.column("source"))]

    return _replaced(docs, F.col(f"`{text}`"), [], {ids: "array<int>"}, make)


def decoded(tokens: DataFrame, model: bytes, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """`tokens` with the column `text` (which it replaces): what the ids stand for. Null ids
    have null. Ids outside the vocabulary raise an IndexError."""

    def make(batch: pa.RecordBatch) -> Iterator[list[pa.Array]]:
        yield [*batch.columns[:-1], decoded_ids(pieces_of(model), batch.column("source"))]

    return _replaced(tokens, F.col(f"`{ids}`").cast("array<int>"), [], {text: "string"}, make)


def tokenized(docs: DataFrame, model: bytes, text: str = "text", ids: str = "token_ids", restored: str = "restored") -> DataFrame:
    """`docs` with `ids` and `restored` in place of the text: its piece ids as `encoded` gives
    them, and whether decoding them gives the same text again. A null text has null ids, which
    give null again. Both steps run in one pass, so a text goes to Python once and stays there."""

    def make(batch: pa.RecordBatch) -> Iterator[list[pa.Array]]:
        table = pieces_of(model)
        for piece in pieces(iter([batch]), "source", TEXT_BYTES):
            texts = piece.column("source")
            lists = encoded_texts(table, texts)
            same = pc.equal(texts, decoded_ids(table, lists).cast(texts.type))
            yield [*piece.columns[:-1], lists, pc.if_else(texts.is_null(), lists.is_null(), same.fill_null(False))]

    return _replaced(docs, F.col(f"`{text}`"), [text], {ids: "array<int>", restored: "boolean"}, make)
